-- The full matrix compared with the one of the rows received before July 2024.
WITH early_airings AS (FROM airings WHERE received_at < TIMESTAMP '2024-07-01'),
early_kpi AS (FROM kpi WHERE received_at < TIMESTAMP '2024-07-01'),
early_vehicles AS (FROM vehicles WHERE received_at < TIMESTAMP '2024-07-01'),
earlier AS (
    WITH airings AS (FROM early_airings),
    kpi AS (FROM early_kpi),
    vehicles AS (FROM early_vehicles)
    FROM ${dense_matrix}
),
later AS ${dense_matrix},
compared AS (
    SELECT 'inserted' AS change_type, * FROM later ANTI JOIN earlier USING (advertiser_id, date)
    UNION ALL
    SELECT 'deleted', * FROM earlier ANTI JOIN later USING (advertiser_id, date)
    UNION ALL
    SELECT 'unchanged', * FROM (FROM later INTERSECT FROM earlier)
    UNION ALL
    SELECT 'updated', *
    FROM (FROM later EXCEPT FROM earlier) SEMI JOIN earlier USING (advertiser_id, date)
)
SELECT advertiser_id, * EXCLUDE (advertiser_id) FROM compared
