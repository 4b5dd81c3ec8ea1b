-- Airings and cost by what the cost rests on.
SELECT advertiser_id,
       CASE WHEN airing_cost IS NULL THEN 'missing'
            WHEN airing_cost > 0 THEN 'billed'
            WHEN airing_cost < 0 THEN 'credit'
            WHEN coalesce(airing_estimated_value, 0) = 0 THEN 'unvalued'
            ELSE 'estimated' END AS basis,
       count(*) AS airing_count,
       count(*) / sum(count(*)) OVER (PARTITION BY advertiser_id) AS airing_share,
       coalesce(sum(cost), 0)::DECIMAL(28, 2) AS cost,
       coalesce(sum(airing_estimated_value), 0)::DECIMAL(28, 2) AS estimated_value
FROM ${valued_airings}
GROUP BY advertiser_id, basis
