-- Each spot's latest version and the number of its distinct deliveries.
SELECT *
FROM ${latest_spots}
JOIN (SELECT airing_id, count(DISTINCT received_at) AS delivery_count FROM airings GROUP BY ALL)
    USING (airing_id)
