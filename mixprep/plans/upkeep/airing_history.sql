-- The periods in which each spot had one state, judged afresh at every moment that a row arrived.
WITH events AS (
    SELECT airing_id, received_at, NULL::BIGINT AS correction_id, true AS stands, advertiser_id,
           airing_date, airing_cost, airing_estimated_value, impressions, local_cover_up,
           program_analysis, placement_type, ad_length
    FROM airings
    UNION
    SELECT airing_id, received_at, correction_id, change_type = 'upsert', advertiser_id,
           airing_date, airing_cost, airing_estimated_value, impressions, local_cover_up,
           program_analysis, placement_type, ad_length
    FROM airing_corrections
    WHERE change_type IN ('upsert', 'cancel')
),
states AS (
    SELECT m.airing_id, m.received_at AS moment,
           CASE WHEN stands THEN struct_pack(
               advertiser_id, airing_date, airing_cost, airing_estimated_value, impressions,
               local_cover_up, program_analysis, placement_type, ad_length
           ) END AS state
    FROM (SELECT DISTINCT airing_id, received_at FROM events) AS m
    JOIN events AS e ON e.airing_id = m.airing_id AND e.received_at <= m.received_at
    QUALIFY row_number() OVER (
        PARTITION BY m.airing_id, m.received_at
        ORDER BY correction_id DESC NULLS LAST, e.received_at DESC
    ) = 1
),
changes AS (
    FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY airing_id ORDER BY moment)
)
SELECT airing_id, row_number() OVER (PARTITION BY airing_id ORDER BY moment)::INT AS version_no,
       moment AS valid_from, valid_to, state.*
FROM (SELECT *, lead(moment) OVER (PARTITION BY airing_id ORDER BY moment) AS valid_to FROM changes)
WHERE state IS NOT NULL
