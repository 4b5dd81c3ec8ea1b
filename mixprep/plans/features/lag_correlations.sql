-- The correlation of sales with each category's cost of 0 to 14 days before.
WITH by_category AS (
    SELECT advertiser_id, date, sales::DOUBLE AS y,
           unnest(['local_cover_up', 'program', 'satellite_variable', 'national']) AS category
    FROM ${spine}
    WHERE sales IS NOT NULL
),
by_lag AS (SELECT *, unnest(range(15))::INTEGER AS lag_days FROM by_category),
lagged AS (
    SELECT g.*, coalesce(t.cost, 0)::DOUBLE AS x
    FROM by_lag AS g
    LEFT JOIN ${daily_category_totals} AS t
        ON t.advertiser_id = g.advertiser_id AND t.category = g.category
        AND t.date = g.date - g.lag_days
)
SELECT advertiser_id, category, lag_days, count(*) AS day_count,
       if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
FROM lagged
GROUP BY ALL
HAVING count(*) >= 30
