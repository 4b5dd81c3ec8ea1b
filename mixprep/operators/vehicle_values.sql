-- The current vehicle reports with a row per vehicle.
WITH reports AS ${current_vehicles}
SELECT advertiser_id, date, 'vod' AS vehicle, vod_spend AS cost, vod_impressions AS impressions
FROM reports
UNION ALL SELECT advertiser_id, date, 'ott', ott_spend, ott_impressions FROM reports
UNION ALL SELECT advertiser_id, date, 'hulu', hulu_spend, hulu_impressions FROM reports
UNION ALL SELECT advertiser_id, date, 'other_tv', other_tv_spend, other_tv_impressions FROM reports
