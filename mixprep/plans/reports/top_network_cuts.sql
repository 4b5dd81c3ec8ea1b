-- Each advertiser's five costliest national networks.
WITH networks AS (
    SELECT advertiser_id, network, count(*) AS airing_count, sum(cost)::DECIMAL(28, 2) AS cost
    FROM ${valued_airings}
    WHERE is_national AND airing_date IS NOT NULL AND network IS NOT NULL
    GROUP BY ALL
)
SELECT advertiser_id,
       row_number() OVER (advertiser ORDER BY cost DESC, network)::INTEGER AS cost_rank,
       network, airing_count, cost, cost::DOUBLE / sum(cost) OVER advertiser AS cost_share
FROM networks
WHERE cost > 0
WINDOW advertiser AS (PARTITION BY advertiser_id)
QUALIFY cost_rank <= 5
