-- Airings, cost and audience in every seven-day window that has an airing.
WITH windowed AS (
    SELECT *, airing_date + unnest(range(7))::INTEGER AS end_date
    FROM ${valued_airings}
    WHERE airing_date IS NOT NULL
)
SELECT advertiser_id, end_date, count(*) AS airing_count,
       coalesce(sum(cost), 0)::DECIMAL(28, 2) AS cost,
       coalesce(sum(impressions), 0)::BIGINT AS impressions
FROM windowed
GROUP BY ALL
