-- Monthly cost counted once, twice and never.
WITH counted AS (
    SELECT *, is_local::INTEGER + is_program::INTEGER + is_satellite::INTEGER + is_national::INTEGER
                  AS times
    FROM ${valued_airings}
    WHERE airing_date IS NOT NULL
)
SELECT advertiser_id, date_trunc('month', airing_date)::DATE AS month_start,
       count(*) AS airing_count, count(*) FILTER (times = 2) AS double_count,
       count(*) FILTER (times = 0) AS uncategorised_count,
       coalesce(sum(cost), 0)::DECIMAL(28, 2) AS total_cost,
       coalesce(sum(cost::DECIMAL(28, 2) * times), 0)::DECIMAL(28, 2) AS category_cost,
       coalesce(sum(cost) FILTER (times = 2), 0)::DECIMAL(28, 2) AS double_cost,
       coalesce(sum(cost) FILTER (times = 0), 0)::DECIMAL(28, 2) AS uncategorised_cost
FROM counted
GROUP BY ALL
