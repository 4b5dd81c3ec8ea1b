-- Monthly cost, audience, price and share of each channel.
WITH days AS (
    SELECT advertiser_id, date, category AS channel, cost, impressions FROM ${daily_category_totals}
    UNION ALL
    SELECT advertiser_id, date, vehicle, cost, impressions FROM ${vehicle_values}
),
months AS (
    SELECT advertiser_id, date_trunc('month', date)::DATE AS month_start, channel,
           coalesce(sum(cost), 0)::DECIMAL(28, 2) AS cost,
           coalesce(sum(impressions), 0)::BIGINT AS impressions
    FROM days
    GROUP BY ALL
)
SELECT *, if(impressions > 0, 1000 * cost::DOUBLE / impressions, NULL) AS cpm,
       if(sum(cost) OVER budget > 0, cost::DOUBLE / sum(cost) OVER budget, NULL) AS cost_share
FROM months
WHERE cost <> 0 OR impressions <> 0
WINDOW budget AS (PARTITION BY advertiser_id, month_start)
