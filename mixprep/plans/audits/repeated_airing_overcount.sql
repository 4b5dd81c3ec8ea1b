-- Cost over all rows against cost over one row per spot.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY advertiser_id, airing_id ORDER BY received_at DESC)
                  AS age
    FROM ${valued_airings}
)
SELECT advertiser_id, count(*) AS row_count, count(DISTINCT airing_id) AS spot_count,
       row_count - count(DISTINCT (airing_id, received_at)) AS copy_count,
       count(DISTINCT (airing_id, received_at)) - spot_count AS resend_count,
       coalesce(sum(cost), 0)::DECIMAL(28, 2) AS row_cost,
       coalesce(sum(cost) FILTER (age = 1), 0)::DECIMAL(28, 2) AS spot_cost,
       (row_cost - spot_cost)::DECIMAL(28, 2) AS overcount
FROM ranked
GROUP BY advertiser_id
