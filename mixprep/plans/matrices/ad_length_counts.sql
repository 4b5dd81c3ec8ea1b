-- Airings per advertiser, day and spot length.
SELECT advertiser_id, airing_date AS date, ad_length, count(*) AS indvar
FROM airings
WHERE airing_date IS NOT NULL AND ad_length IS NOT NULL
GROUP BY ALL
