-- The monthly totals of the daily category table.
SELECT date_trunc('month', date)::DATE AS month_start, category, count(*) AS stored_rows,
       count(DISTINCT advertiser_id) AS advertiser_count,
       sum(airing_count)::BIGINT AS airing_count, sum(cost)::DECIMAL(28, 2) AS cost,
       sum(impressions)::BIGINT AS impressions
FROM ${daily_category_totals}
GROUP BY ALL
