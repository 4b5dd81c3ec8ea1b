-- The zero-filled matrix over inputs in which all advertisers have become one.
WITH pooled_kpi AS (
    SELECT 0 AS advertiser_id, 0 AS kpi_row_id, kpi_date, sum(sales) AS sales, 0 AS visits,
           0 AS leads
    FROM ${current_kpi}
    GROUP BY kpi_date
),
pooled_vehicles AS (
    SELECT 0 AS advertiser_id, 0 AS vehicle_row_id, vehicle_date,
           sum(vod_spend) AS vod_spend, sum(ott_spend) AS ott_spend,
           sum(hulu_spend) AS hulu_spend, sum(other_tv_spend) AS other_tv_spend
    FROM ${current_vehicles}
    GROUP BY vehicle_date
),
pooled_airings AS (SELECT * REPLACE (0 AS advertiser_id) FROM airings)
SELECT * EXCLUDE (advertiser_id)
FROM (
    WITH airings AS (FROM pooled_airings),
    kpi AS (FROM pooled_kpi),
    vehicles AS (FROM pooled_vehicles)
    FROM ${dense_matrix}
)
