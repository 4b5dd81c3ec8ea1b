-- Each vehicle's total and days in use, under both measures.
WITH reported AS ${vehicle_values},
measured AS (
    SELECT advertiser_id, date, vehicle, 'cost' AS measure, cost::DECIMAL(28, 2) AS amount
    FROM reported
    UNION ALL
    SELECT advertiser_id, date, vehicle, 'impressions', impressions FROM reported
)
SELECT advertiser_id, vehicle, measure, sum(amount)::DECIMAL(28, 2) AS total,
       coalesce(sum(amount) > 0, false) AS active, count(*) FILTER (amount > 0) AS positive_days,
       min(date) FILTER (amount > 0) AS first_date, max(date) FILTER (amount > 0) AS last_date
FROM measured
GROUP BY ALL
