-- Airings of each of an advertiser's lengths on each of its spine days, beside sales.
WITH counts AS ${ad_length_counts}
SELECT advertiser_id, date, ad_length, coalesce(indvar, 0) AS indvar, sales AS kpi_raw
FROM ${spine}
JOIN (SELECT DISTINCT advertiser_id, ad_length FROM counts) USING (advertiser_id)
LEFT JOIN counts USING (advertiser_id, date, ad_length)
