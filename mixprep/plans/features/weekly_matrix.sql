-- The spine rows of the zero-filled matrix, summed by week and logged.
WITH weeks AS (
    SELECT advertiser_id, date_trunc('week', date)::DATE AS week_start, count(*) AS day_count,
           sum(COLUMNS('(.*)_raw'))::DECIMAL(28, 2) AS '\1_raw'
    FROM ${dense_matrix}
    WHERE day_num_increment > 0
    GROUP BY advertiser_id, week_start
)
SELECT advertiser_id, week_start,
       row_number() OVER (PARTITION BY advertiser_id ORDER BY week_start) AS week_num,
       day_count, COLUMNS('_raw'),
       if(COLUMNS('(.*)_raw') >= 0, ln(COLUMNS('(.*)_raw') + 1e-4), NULL) AS '\1_log'
FROM weeks
