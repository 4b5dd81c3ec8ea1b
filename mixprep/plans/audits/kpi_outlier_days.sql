-- Days more than five median deviations from their weekday's median.
WITH centred AS (
    SELECT advertiser_id, date, sales, count(*) OVER weekday AS days,
           median(sales::DECIMAL(30, 4)) OVER weekday AS middle
    FROM ${current_kpi}
    WHERE sales IS NOT NULL
    WINDOW weekday AS (PARTITION BY advertiser_id, isodow(date))
),
scaled AS (
    SELECT *, median(abs(sales - middle)) OVER (PARTITION BY advertiser_id, isodow(date)) AS spread
    FROM centred
)
SELECT advertiser_id, date, sales, middle::DOUBLE AS median_sales,
       spread::DOUBLE AS median_deviation, (sales - middle)::DOUBLE / spread AS score
FROM scaled
WHERE days >= 5 AND spread > 0 AND abs(sales - middle) > 5 * spread
