-- Each category's cost on, before and up to every spine day.
WITH grid AS (
    SELECT advertiser_id, date,
           unnest(['local_cover_up', 'program', 'satellite_variable', 'national']) AS category
    FROM ${spine}
)
SELECT g.advertiser_id, g.date, g.category,
       coalesce(sum(t.cost) FILTER (t.date = g.date), 0)::DECIMAL(28, 2) AS cost,
       coalesce(sum(t.cost) FILTER (t.date = g.date - 1), 0)::DECIMAL(28, 2) AS cost_lag_1,
       coalesce(sum(t.cost) FILTER (t.date = g.date - 7), 0)::DECIMAL(28, 2) AS cost_lag_7,
       coalesce(sum(t.cost) FILTER (t.date > g.date - 7), 0)::DECIMAL(28, 2) AS cost_sum_7,
       coalesce(sum(t.cost), 0)::DECIMAL(28, 2) AS cost_sum_28
FROM grid AS g
LEFT JOIN ${daily_category_totals} AS t
    ON t.advertiser_id = g.advertiser_id AND t.category = g.category
    AND t.date BETWEEN g.date - 27 AND g.date
GROUP BY ALL
