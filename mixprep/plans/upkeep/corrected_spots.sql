-- The spots that stand once every correction has been applied.
WITH deciding AS (
    SELECT *
    FROM airing_corrections
    WHERE change_type IN ('upsert', 'cancel')
    QUALIFY row_number() OVER (PARTITION BY airing_id ORDER BY correction_id DESC) = 1
)
SELECT *, 'logged' AS origin
FROM ${latest_spots}
WHERE airing_id NOT IN (SELECT airing_id FROM deciding)
UNION ALL
SELECT airing_id, advertiser_id, airing_date, airing_cost, airing_estimated_value, impressions,
       local_cover_up, program_analysis, placement_type, ad_length,
       if(airing_id IN (SELECT airing_id FROM airings), 'corrected', 'added')
FROM deciding
WHERE change_type = 'upsert'
