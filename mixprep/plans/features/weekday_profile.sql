-- Mean sales and national cost by weekday.
WITH profile AS (
    SELECT advertiser_id, weekday::INTEGER AS weekday_number, dayname(date) AS weekday_name,
           count(*) AS day_count, avg(sales) AS mean_sales,
           avg(coalesce(cost, 0)) AS mean_national_cost
    FROM ${spine}
    LEFT JOIN (FROM ${daily_category_totals} WHERE category = 'national')
        USING (advertiser_id, date)
    WHERE sales IS NOT NULL
    GROUP BY ALL
)
SELECT profile.*, profile.mean_sales / nullif(sunday.mean_sales, 0) AS sales_index
FROM profile
LEFT JOIN (FROM profile WHERE weekday_number = 7) AS sunday USING (advertiser_id)
