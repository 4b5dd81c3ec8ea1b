-- Each logged column minus its advertiser's mean, and its sample variance.
SELECT advertiser_id, date,
       if(
           min(COLUMNS('(.*)_log')) OVER series = max(COLUMNS('(.*)_log')) OVER series,
           COLUMNS('(.*)_log') - min(COLUMNS('(.*)_log')) OVER series,
           COLUMNS('(.*)_log') - avg(COLUMNS('(.*)_log')) OVER series
       ) AS '\1_centered',
       var_samp(COLUMNS('(.*)_log')) OVER series AS '\1_variance'
FROM ${dense_matrix}
WINDOW series AS (PARTITION BY advertiser_id)
