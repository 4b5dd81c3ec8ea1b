-- Flights of airings, with mean sales during and before each.
WITH days AS (
    SELECT advertiser_id, airing_date, count(*) AS airing_count, sum(cost) AS cost,
           airing_date - lag(airing_date) OVER (PARTITION BY advertiser_id ORDER BY airing_date)
               AS step
    FROM ${valued_airings}
    WHERE airing_date IS NOT NULL
    GROUP BY advertiser_id, airing_date
),
numbered AS (
    SELECT *, count(*) FILTER (step IS NULL OR step > 7)
                  OVER (PARTITION BY advertiser_id ORDER BY airing_date)::INTEGER AS flight_no
    FROM days
),
flights AS (
    SELECT advertiser_id, flight_no, min(airing_date) AS start_date, max(airing_date) AS end_date,
           sum(airing_count)::BIGINT AS airing_count, coalesce(sum(cost), 0)::DECIMAL(28, 2) AS cost
    FROM numbered
    GROUP BY ALL
)
SELECT flights.*,
       avg(sales) FILTER (date BETWEEN start_date AND end_date) AS mean_sales,
       avg(sales) FILTER (date BETWEEN start_date - 7 AND start_date - 1) AS mean_sales_before
FROM flights
LEFT JOIN ${current_kpi} USING (advertiser_id)
GROUP BY ALL
