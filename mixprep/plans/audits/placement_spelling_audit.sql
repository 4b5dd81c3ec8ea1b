-- Placement types that are a few edits away from a named placement.
WITH names (place, name) AS (
    VALUES (1, 'Satellite'), (2, 'Broadcast - Local'), (3, 'Cable - Local'), (4, 'PI'),
           (5, 'Streaming'), (6, 'VOD'), (7, 'Cinema')
),
folded_names AS (
    SELECT *, lower(regexp_replace(name, '[^A-Za-z0-9]', '', 'g')) AS target FROM names
),
spellings AS (
    SELECT placement_type, lower(regexp_replace(placement_type, '[^A-Za-z0-9]', '', 'g')) AS folded,
           count(*) AS airing_count, count(DISTINCT advertiser_id) AS advertiser_count,
           coalesce(sum(cost) FILTER (is_national), 0)::DECIMAL(28, 2) AS national_cost
    FROM ${valued_airings}
    WHERE placement_type NOT IN (SELECT name FROM names)
    GROUP BY ALL
)
SELECT placement_type, name AS likely_placement, airing_count, advertiser_count, national_cost
FROM spellings
JOIN folded_names ON levenshtein(folded, target) <= length(target) // 4
QUALIFY row_number() OVER (
    PARTITION BY placement_type ORDER BY levenshtein(folded, target), place
) = 1
