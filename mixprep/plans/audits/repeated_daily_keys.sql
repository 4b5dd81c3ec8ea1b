-- The days that a feed reports more than once.
WITH reports AS (
    SELECT 'kpi' AS source, advertiser_id, kpi_date AS date, kpi_row_id AS row_id,
           (sales, visits, leads + 0)::VARCHAR AS figures
    FROM kpi
    UNION ALL
    SELECT 'vehicles', advertiser_id, vehicle_date, vehicle_row_id,
           (vod_spend, vod_impressions, ott_spend, ott_impressions, hulu_spend, hulu_impressions,
            other_tv_spend, other_tv_impressions)::VARCHAR
    FROM vehicles
)
SELECT source, advertiser_id, date, count(*) AS row_count, count(DISTINCT figures) AS version_count,
       min(row_id) AS first_row_id, max(row_id) AS current_row_id
FROM reports
WHERE date IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
