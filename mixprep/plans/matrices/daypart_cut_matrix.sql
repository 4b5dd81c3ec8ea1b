-- Zero-filled TV cost and sales for the total and for each daypart.
WITH dated AS (SELECT * FROM ${valued_airings} WHERE airing_date IS NOT NULL),
cut_airings AS (
    SELECT *, airing_date AS date, 'total' AS cut FROM dated
    UNION ALL
    SELECT *, airing_date, 'daypart:' || daypart FROM dated WHERE daypart IS NOT NULL
),
filled AS (
    SELECT advertiser_id, cut, date,
           coalesce(sum(cost) FILTER (is_local), 0)::DECIMAL(28, 2) AS local_cover_up_raw,
           coalesce(sum(cost) FILTER (is_program), 0)::DECIMAL(28, 2) AS program_raw,
           coalesce(sum(cost) FILTER (is_satellite), 0)::DECIMAL(28, 2) AS satellite_variable_raw,
           coalesce(sum(cost) FILTER (is_national), 0)::DECIMAL(28, 2) AS national_raw,
           coalesce(sales, 0)::DECIMAL(28, 2) AS kpi_raw
    FROM ${spine}
    JOIN (SELECT DISTINCT advertiser_id, cut FROM cut_airings) USING (advertiser_id)
    LEFT JOIN cut_airings USING (advertiser_id, cut, date)
    GROUP BY advertiser_id, cut, date, sales
)
SELECT *,
       if(local_cover_up_raw >= 0, ln(local_cover_up_raw + 1e-4), NULL) AS local_cover_up_log,
       if(program_raw >= 0, ln(program_raw + 1e-4), NULL) AS program_log,
       if(satellite_variable_raw >= 0, ln(satellite_variable_raw + 1e-4), NULL)
           AS satellite_variable_log,
       if(national_raw >= 0, ln(national_raw + 1e-4), NULL) AS national_log,
       if(kpi_raw >= 0, ln(kpi_raw + 1e-4), NULL) AS kpi_log
FROM filled
