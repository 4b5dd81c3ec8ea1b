-- A column of cost per category, for every day with a categorised airing.
SELECT advertiser_id, airing_date AS date, count(*) AS airing_count,
       sum(coalesce(cost, 0)) FILTER (is_local)::DECIMAL(28, 2) AS local_cover_up_raw,
       sum(coalesce(cost, 0)) FILTER (is_program)::DECIMAL(28, 2) AS program_raw,
       sum(coalesce(cost, 0)) FILTER (is_satellite)::DECIMAL(28, 2) AS satellite_variable_raw,
       sum(coalesce(cost, 0)) FILTER (is_national)::DECIMAL(28, 2) AS national_raw
FROM ${valued_airings}
WHERE airing_date IS NOT NULL AND (is_local OR is_program OR is_satellite OR is_national)
GROUP BY ALL
