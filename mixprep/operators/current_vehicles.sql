-- The last vehicle report of each advertiser and day.
SELECT *, vehicle_date AS date
FROM vehicles
WHERE vehicle_date IS NOT NULL
QUALIFY vehicle_row_id = max(vehicle_row_id) OVER (PARTITION BY advertiser_id, vehicle_date)
