-- The cells in which the two matrices differ.
WITH cells AS (
    SELECT advertiser_id, date, s.date IS NULL AS dense_only,
           unnest(['local_cover_up', 'program', 'satellite_variable', 'national', 'kpi']) || '_raw'
               AS feature,
           unnest([
               d.local_cover_up_raw, d.program_raw, d.satellite_variable_raw, d.national_raw,
               d.kpi_raw
           ]) AS dense_value,
           unnest([
               s.local_cover_up_raw, s.program_raw, s.satellite_variable_raw, s.national_raw,
               s.kpi_raw
           ]) AS sparse_value
    FROM ${dense_matrix} AS d
    LEFT JOIN ${sparse_matrix} AS s USING (advertiser_id, date)
)
SELECT advertiser_id, date, feature,
       CASE WHEN dense_only THEN 'lead_in'
            WHEN dense_value = 0 AND sparse_value IS NULL THEN 'filled_zero'
            ELSE 'flag_rule' END AS reason,
       dense_value, sparse_value
FROM cells
WHERE dense_value IS DISTINCT FROM sparse_value
