-- Each spot in the version that arrived last.
SELECT airing_id, advertiser_id, airing_date, airing_cost, airing_estimated_value, impressions,
       local_cover_up, program_analysis, placement_type, ad_length
FROM airings
QUALIFY row_number() OVER (PARTITION BY airing_id ORDER BY received_at DESC) = 1
