-- The zero-filled matrix of cost and sales, built by chained joins.
WITH tv AS (
    SELECT advertiser_id, airing_date AS date,
           sum(cost) FILTER (is_local) AS local_cover_up_sum,
           sum(cost) FILTER (is_program) AS program_sum,
           sum(cost) FILTER (is_satellite) AS satellite_variable_sum,
           sum(cost) FILTER (is_national) AS national_sum
    FROM ${valued_airings}
    WHERE airing_date IS NOT NULL
    GROUP BY ALL
),
media AS ${current_vehicles},
active AS (
    SELECT advertiser_id,
           sum(vod_spend) > 0 AS vod,
           sum(ott_spend) > 0 AS ott,
           sum(hulu_spend) > 0 AS hulu,
           sum(other_tv_spend) > 0 AS other_tv
    FROM media
    GROUP BY ALL
),
joined AS (
    SELECT *
    FROM (SELECT advertiser_id, date, day_num_increment, weekday FROM ${spine})
    FULL JOIN tv USING (advertiser_id, date)
    FULL JOIN (
        SELECT media.* FROM media JOIN active USING (advertiser_id)
        WHERE vod OR ott OR hulu OR other_tv
    ) USING (advertiser_id, date)
),
filled AS (
    SELECT advertiser_id, date, coalesce(day_num_increment, 0) AS day_num_increment,
           CASE WHEN weekday = 1 THEN 1 ELSE 0 END AS monday,
           CASE WHEN weekday = 2 THEN 1 ELSE 0 END AS tuesday,
           CASE WHEN weekday = 3 THEN 1 ELSE 0 END AS wednesday,
           CASE WHEN weekday = 4 THEN 1 ELSE 0 END AS thursday,
           CASE WHEN weekday = 5 THEN 1 ELSE 0 END AS friday,
           CASE WHEN weekday = 6 THEN 1 ELSE 0 END AS saturday,
           coalesce(local_cover_up_sum, 0)::DECIMAL(28, 2) AS local_cover_up_raw,
           coalesce(program_sum, 0)::DECIMAL(28, 2) AS program_raw,
           coalesce(satellite_variable_sum, 0)::DECIMAL(28, 2) AS satellite_variable_raw,
           coalesce(national_sum, 0)::DECIMAL(28, 2) AS national_raw,
           if(vod, coalesce(vod_spend, 0), NULL)::DECIMAL(28, 2) AS vod_raw,
           if(ott, coalesce(ott_spend, 0), NULL)::DECIMAL(28, 2) AS ott_raw,
           if(hulu, coalesce(hulu_spend, 0), NULL)::DECIMAL(28, 2) AS hulu_raw,
           if(other_tv, coalesce(other_tv_spend, 0), NULL)::DECIMAL(28, 2) AS other_tv_raw,
           coalesce(sales, 0)::DECIMAL(28, 2) AS kpi_raw
    FROM joined
    JOIN ${current_kpi} USING (advertiser_id, date)
    LEFT JOIN active USING (advertiser_id)
    WHERE advertiser_id IN (SELECT advertiser_id FROM tv)
)
SELECT *,
       if(local_cover_up_raw >= 0, ln(local_cover_up_raw + 1e-4), NULL) AS local_cover_up_log,
       if(program_raw >= 0, ln(program_raw + 1e-4), NULL) AS program_log,
       if(satellite_variable_raw >= 0, ln(satellite_variable_raw + 1e-4), NULL)
           AS satellite_variable_log,
       if(national_raw >= 0, ln(national_raw + 1e-4), NULL) AS national_log,
       if(vod_raw >= 0, ln(vod_raw + 1e-4), NULL) AS vod_log,
       if(ott_raw >= 0, ln(ott_raw + 1e-4), NULL) AS ott_log,
       if(hulu_raw >= 0, ln(hulu_raw + 1e-4), NULL) AS hulu_log,
       if(other_tv_raw >= 0, ln(other_tv_raw + 1e-4), NULL) AS other_tv_log,
       if(kpi_raw >= 0, ln(kpi_raw + 1e-4), NULL) AS kpi_log
FROM filled
