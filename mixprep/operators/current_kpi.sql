-- The last KPI report of each advertiser and day.
SELECT *, kpi_date AS date
FROM kpi
WHERE kpi_date IS NOT NULL
QUALIFY kpi_row_id = max(kpi_row_id) OVER (PARTITION BY advertiser_id, kpi_date)
