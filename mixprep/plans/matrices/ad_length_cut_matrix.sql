-- The ad-length matrix, and its counts above 0 within each daypart and each network.
SELECT advertiser_id, 'total' AS cut, date, ad_length, indvar, kpi_raw
FROM ${ad_length_matrix}
UNION ALL
SELECT advertiser_id, cut, date, ad_length, count(*), sales
FROM (
    SELECT advertiser_id, airing_date AS date, ad_length,
           unnest(['daypart:' || daypart, 'network:' || network]) AS cut
    FROM airings
)
JOIN ${spine} USING (advertiser_id, date)
WHERE cut IS NOT NULL AND ad_length IS NOT NULL
GROUP BY ALL
