-- Spots logged at cost 0, with each price billed for them within 30 days.
SELECT DISTINCT c.correction_id, a.received_at AS logged_at, a.airing_id, a.advertiser_id,
       a.airing_estimated_value AS estimated_value, c.airing_cost AS billed_cost,
       a.airing_estimated_value::DECIMAL(27, 2) - c.airing_cost AS estimate_error
FROM airings AS a
JOIN airing_corrections AS c USING (airing_id)
WHERE a.airing_cost = 0 AND c.change_type = 'upsert' AND c.airing_cost > 0
  AND c.received_at BETWEEN a.received_at AND a.received_at + INTERVAL 720 HOURS
