-- Every airing once for each category that it is in.
WITH valued AS ${valued_airings}
SELECT *, 'local_cover_up' AS category FROM valued WHERE is_local
UNION ALL SELECT *, 'program' FROM valued WHERE is_program
UNION ALL SELECT *, 'satellite_variable' FROM valued WHERE is_satellite
UNION ALL SELECT *, 'national' FROM valued WHERE is_national
