-- The matrix of cost and sales that keeps missing values.
WITH tv AS (
    SELECT advertiser_id, airing_date AS date,
           sum(coalesce(cost, 0)) FILTER (local_cover_up = 1) AS local_sum,
           sum(coalesce(cost, 0)) FILTER (program_analysis = 1) AS program_sum,
           sum(coalesce(cost, 0)) FILTER (is_satellite) AS satellite_sum,
           sum(coalesce(cost, 0)) FILTER (is_national) AS national_sum
    FROM ${valued_airings}
    GROUP BY ALL
),
media AS (
    SELECT advertiser_id, date,
           if(sum(vod_spend) OVER series > 0, vod_spend, NULL) AS vod,
           if(sum(ott_spend) OVER series > 0, ott_spend, NULL) AS ott,
           if(sum(hulu_spend) OVER series > 0, hulu_spend, NULL) AS hulu,
           if(sum(other_tv_spend) OVER series > 0, other_tv_spend, NULL) AS other_tv
    FROM ${current_vehicles}
    WINDOW series AS (PARTITION BY advertiser_id)
)
SELECT advertiser_id,
       (weekday = 1)::INTEGER AS monday,
       (weekday = 2)::INTEGER AS tuesday,
       (weekday = 3)::INTEGER AS wednesday,
       (weekday = 4)::INTEGER AS thursday,
       (weekday = 5)::INTEGER AS friday,
       (weekday = 6)::INTEGER AS saturday,
       date,
       local_sum::DECIMAL(28, 2) AS local_cover_up_raw,
       program_sum::DECIMAL(28, 2) AS program_raw,
       satellite_sum::DECIMAL(28, 2) AS satellite_variable_raw,
       national_sum::DECIMAL(28, 2) AS national_raw,
       vod::DECIMAL(28, 2) AS vod_spend,
       ott::DECIMAL(28, 2) AS ott_spend,
       hulu::DECIMAL(28, 2) AS hulu_spend,
       other_tv::DECIMAL(28, 2) AS other_tv_spend,
       sales::DECIMAL(28, 2) AS kpi_raw,
       CASE sign(local_sum) WHEN 0 THEN 0 WHEN 1 THEN ln(local_sum) END AS local_cover_up_log,
       CASE sign(program_sum) WHEN 0 THEN 0 WHEN 1 THEN ln(program_sum) END AS program_log,
       CASE sign(satellite_sum) WHEN 0 THEN 0 WHEN 1 THEN ln(satellite_sum) END
           AS satellite_variable_log,
       CASE sign(national_sum) WHEN 0 THEN 0 WHEN 1 THEN ln(national_sum) END AS national_log,
       CASE sign(sales) WHEN 0 THEN 0 WHEN 1 THEN ln(sales) END AS kpi_log
FROM ${spine}
LEFT JOIN tv USING (advertiser_id, date)
LEFT JOIN media USING (advertiser_id, date)
