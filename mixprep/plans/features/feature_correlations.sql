-- The correlation of every two logged columns on an advertiser's spine days.
WITH cells AS (
    SELECT advertiser_id, date, unnest(range(9)) AS place,
           unnest([
               'local_cover_up', 'program', 'satellite_variable', 'national', 'vod', 'ott', 'hulu',
               'other_tv', 'kpi'
           ]) || '_log' AS feature,
           unnest(list_value(*COLUMNS('_raw'))) AS raw,
           unnest(list_value(*COLUMNS('_log'))) AS logged
    FROM ${dense_matrix}
    WHERE day_num_increment > 0
),
coupled AS (
    SELECT advertiser_id, a.feature AS feature_a, b.feature AS feature_b,
           if(b.logged IS NULL, NULL, a.logged) AS x, if(a.logged IS NULL, NULL, b.logged) AS y
    FROM cells AS a
    JOIN cells AS b USING (advertiser_id, date)
    WHERE a.place < b.place AND a.raw IS NOT NULL AND b.raw IS NOT NULL
)
SELECT advertiser_id, feature_a, feature_b, count(x) AS day_count,
       if(count(x) >= 3 AND min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
FROM coupled
GROUP BY ALL
