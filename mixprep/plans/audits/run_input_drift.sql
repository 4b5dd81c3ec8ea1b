-- Each run against the rows dated before it, as known then and now.
WITH costs AS (
    SELECT run_id, sum(cost) FILTER (received_at <= requested_at) AS known, sum(cost) AS final,
           count(*) FILTER (received_at > requested_at) AS late
    FROM model_runs
    JOIN ${valued_airings} USING (advertiser_id)
    WHERE airing_date < requested_at::DATE
    GROUP BY ALL
),
days AS (
    SELECT run_id,
           last(sales ORDER BY kpi_row_id) FILTER (received_at <= requested_at) AS known,
           last(sales ORDER BY kpi_row_id) AS final
    FROM model_runs
    JOIN kpi USING (advertiser_id)
    WHERE kpi_date < requested_at::DATE
    GROUP BY run_id, kpi_date
),
sales AS (SELECT run_id, sum(known) AS known, sum(final) AS final FROM days GROUP BY ALL)
SELECT run_id, advertiser_id, coalesce(costs.known, 0)::DECIMAL(28, 2) AS known_cost,
       coalesce(costs.final, 0)::DECIMAL(28, 2) AS final_cost, coalesce(late, 0) AS late_airings,
       coalesce(sales.known, 0)::DECIMAL(28, 2) AS known_sales,
       coalesce(sales.final, 0)::DECIMAL(28, 2) AS final_sales
FROM model_runs
LEFT JOIN costs USING (run_id)
LEFT JOIN sales USING (run_id)
