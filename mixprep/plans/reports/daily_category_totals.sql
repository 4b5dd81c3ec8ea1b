-- Airings, cost and audience per advertiser, day and category.
SELECT advertiser_id, airing_date AS date, category, count(*) AS airing_count,
       coalesce(sum(cost), 0)::DECIMAL(28, 2) AS cost,
       coalesce(sum(impressions), 0)::BIGINT AS impressions
FROM ${category_airings}
WHERE airing_date IS NOT NULL
GROUP BY ALL
