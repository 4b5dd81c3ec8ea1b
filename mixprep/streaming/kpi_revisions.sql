-- Each day's last KPI report and how far its sales are from the first report's.
SELECT advertiser_id, kpi_date, kpi_row_id, sales, visits,
       if(isfinite(leads), leads, NULL) AS leads, count(*) OVER one_day AS report_count,
       sales::DECIMAL(27, 2) - first_value(sales) OVER (one_day ORDER BY kpi_row_id)
           AS sales_revision
FROM kpi
WHERE kpi_date IS NOT NULL
WINDOW one_day AS (PARTITION BY advertiser_id, kpi_date)
QUALIFY kpi_row_id = max(kpi_row_id) OVER one_day
