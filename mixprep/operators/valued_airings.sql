-- Every airing with its effective cost and whether it is in each category.
SELECT *,
       CASE WHEN airing_cost = 0 THEN airing_estimated_value ELSE airing_cost END AS cost,
       coalesce(local_cover_up <> 0, false) AS is_local,
       coalesce(program_analysis <> 0, false) AS is_program,
       coalesce(placement_type = 'Satellite' AND program_analysis = 0, false) AS is_satellite,
       coalesce(
           local_cover_up = 0 AND program_analysis = 0 AND coalesce(placement_type, '') NOT IN (
               'Satellite', 'Broadcast - Local', 'Cable - Local', 'PI', 'Streaming', 'VOD', 'Cinema'
           ),
           false
       ) AS is_national
FROM airings
