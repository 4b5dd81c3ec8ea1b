-- The monthly category totals of the log beside those of the corrected spots.
WITH spots AS ${corrected_spots},
logged AS ${daily_category_totals},
corrected AS (WITH airings AS (FROM spots) FROM ${daily_category_totals})
SELECT advertiser_id, date_trunc('month', date)::DATE AS month_start, category,
       coalesce(sum(logged.airing_count), 0)::BIGINT AS logged_count,
       coalesce(sum(corrected.airing_count), 0)::BIGINT AS corrected_count,
       coalesce(sum(logged.cost), 0)::DECIMAL(28, 2) AS logged_cost,
       coalesce(sum(corrected.cost), 0)::DECIMAL(28, 2) AS corrected_cost,
       (corrected_cost - logged_cost)::DECIMAL(28, 2) AS cost_change
FROM logged
FULL JOIN corrected USING (advertiser_id, date, category)
GROUP BY advertiser_id, month_start, category
