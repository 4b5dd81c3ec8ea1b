-- Cost and audience by advertiser, quarter and placement type, with subtotals.
WITH dated AS (
    SELECT *, date_trunc('quarter', airing_date)::DATE AS quarter_start
    FROM ${valued_airings}
    WHERE airing_date IS NOT NULL
)
SELECT (3 - bit_count(grouping(advertiser_id, quarter_start, placement_type)))::INTEGER AS level_no,
       advertiser_id, quarter_start, placement_type, count(*) AS airing_count,
       coalesce(sum(cost), 0)::DECIMAL(28, 2) AS cost,
       coalesce(sum(impressions), 0)::BIGINT AS impressions,
       count(DISTINCT airing_date) AS air_days
FROM dated
GROUP BY ROLLUP (advertiser_id, quarter_start, placement_type)
HAVING count(*) > 0
