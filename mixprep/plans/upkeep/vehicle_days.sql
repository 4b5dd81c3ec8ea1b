-- The last vehicle report of each day, with the number of reports for that day.
SELECT advertiser_id, vehicle_date, vehicle_row_id, vod_spend, vod_impressions, ott_spend,
       ott_impressions, hulu_spend, hulu_impressions, other_tv_spend, other_tv_impressions,
       count(*) OVER one_day AS report_count
FROM vehicles
WHERE vehicle_date IS NOT NULL
WINDOW one_day AS (PARTITION BY advertiser_id, vehicle_date)
QUALIFY vehicle_row_id = max(vehicle_row_id) OVER one_day
