-- The daily cost, at least 0, of each category and of each active vehicle.
SELECT advertiser_id, date, category AS channel, greatest(cost, 0)::DOUBLE AS cost
FROM ${daily_category_totals}
UNION ALL
SELECT advertiser_id, date, vehicle, greatest(cost, 0)::DOUBLE
FROM ${vehicle_values}
QUALIFY sum(cost) OVER (PARTITION BY advertiser_id, vehicle) > 0
