-- Every row of the log with its cost, the basis of that cost and its categories.
SELECT airing_id, received_at, advertiser_id, airing_date, cost,
       CASE WHEN airing_cost IS NULL THEN 'missing'
            WHEN airing_cost > 0 THEN 'billed'
            WHEN airing_cost < 0 THEN 'credit'
            WHEN coalesce(airing_estimated_value, 0) = 0 THEN 'unvalued'
            ELSE 'estimated' END AS basis,
       is_local AS in_local_cover_up, is_program AS in_program,
       is_satellite AS in_satellite_variable, is_national AS in_national,
       coalesce(local_cover_up NOT IN (0, 1) OR program_analysis NOT IN (0, 1), false)
           AS flag_rule_matters
FROM ${valued_airings}
