-- Each spot priced at what all other advertisers paid in its market, summed by quarter.
WITH latest AS (
    FROM airings QUALIFY row_number() OVER (PARTITION BY airing_id ORDER BY received_at DESC) = 1
),
spots AS (
    SELECT *, date_trunc('quarter', airing_date)::DATE AS quarter_start
    FROM latest
    WHERE airing_date IS NOT NULL AND airing_cost > 0 AND impressions > 0
),
priced AS (
    SELECT *, impressions * (
        SELECT sum(o.airing_cost)::DOUBLE / sum(o.impressions)
        FROM spots AS o
        WHERE o.advertiser_id <> s.advertiser_id AND o.quarter_start = s.quarter_start
          AND o.network = s.network AND o.daypart = s.daypart AND o.ad_length = s.ad_length
    ) AS benchmark
    FROM spots AS s
)
SELECT advertiser_id, quarter_start, count(*) AS spot_count,
       sum(airing_cost)::DECIMAL(28, 2) AS cost, count(benchmark) AS compared_count,
       coalesce(sum(airing_cost) FILTER (benchmark IS NOT NULL), 0)::DECIMAL(28, 2) AS compared_cost,
       coalesce(sum(benchmark), 0) AS benchmark_cost,
       compared_cost::DOUBLE / sum(benchmark) AS price_index
FROM priced
GROUP BY advertiser_id, quarter_start
