-- Every day of any input, and what the matrix does with it.
WITH tv AS (
    SELECT advertiser_id, airing_date AS date, count(*) AS airings,
           count(*) FILTER (is_local OR is_program OR is_satellite OR is_national) AS categorised,
           sum(cost) FILTER (is_local OR is_program OR is_satellite OR is_national) AS cost
    FROM ${valued_airings}
    WHERE airing_date IS NOT NULL
    GROUP BY ALL
)
SELECT advertiser_id, date, coalesce(airings, 0) AS airing_count,
       coalesce(categorised, 0) AS categorised_count,
       coalesce(cost, 0)::DECIMAL(28, 2) AS categorised_cost,
       kpi_row_id IS NOT NULL AS has_kpi, vehicle_row_id IS NOT NULL AS has_vehicles,
       CASE sign(day_num_increment) WHEN 1 THEN 'spine' WHEN 0 THEN 'lead_in' ELSE 'dropped' END
           AS fate
FROM tv
FULL JOIN ${current_kpi} USING (advertiser_id, date)
FULL JOIN ${current_vehicles} USING (advertiser_id, date)
LEFT JOIN ${dense_matrix} USING (advertiser_id, date)
