-- Missing, zero, negative and extreme values by column and month of arrival.
WITH cells AS (
    SELECT 'airings' AS source, received_at, column_name, amount::DOUBLE AS amount
    FROM airings UNPIVOT INCLUDE NULLS (amount FOR column_name IN (
        airing_cost, airing_estimated_value, impressions, local_cover_up, program_analysis,
        ad_length
    ))
    UNION ALL
    SELECT 'kpi', received_at, column_name, amount
    FROM kpi UNPIVOT INCLUDE NULLS (amount FOR column_name IN (sales, visits, leads))
    UNION ALL
    SELECT 'vehicles', received_at, column_name, amount
    FROM vehicles UNPIVOT INCLUDE NULLS (amount FOR column_name IN (
        vod_spend, vod_impressions, ott_spend, ott_impressions, hulu_spend, hulu_impressions,
        other_tv_spend, other_tv_impressions
    ))
),
known AS (SELECT * REPLACE (if(isfinite(amount), amount, NULL) AS amount) FROM cells)
SELECT source, column_name, date_trunc('month', received_at)::DATE AS month_start,
       count(*) AS row_count, count(*) FILTER (amount IS NULL) AS missing_count,
       count(*) FILTER (amount = 0) AS zero_count, count(*) FILTER (amount < 0) AS negative_count,
       min(amount) AS min_value, max(amount) AS max_value
FROM known
GROUP BY ALL
