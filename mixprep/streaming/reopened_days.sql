-- The days with airings that arrived more than a week behind their advertiser's feed.
WITH marked AS (
    SELECT *,
           max(airing_date) OVER (
               PARTITION BY advertiser_id ORDER BY received_at
               RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
           ) - airing_date AS behind
    FROM ${valued_airings}
    WHERE airing_date IS NOT NULL
)
SELECT advertiser_id, airing_date AS date, count(*) AS late_count,
       coalesce(sum(cost), 0)::DECIMAL(28, 2) AS late_cost, max(behind)::INTEGER AS max_days_behind
FROM marked
WHERE behind > 7
GROUP BY ALL
