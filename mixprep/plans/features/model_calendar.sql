-- Each advertiser's spine days with their calendar columns.
SELECT advertiser_id, date, first_airing, day_num_increment, weekday::INTEGER AS weekday_number,
       dayname(date) AS weekday_name, (weekday = 1)::INTEGER AS monday,
       (weekday = 2)::INTEGER AS tuesday, (weekday = 3)::INTEGER AS wednesday,
       (weekday = 4)::INTEGER AS thursday, (weekday = 5)::INTEGER AS friday,
       (weekday = 6)::INTEGER AS saturday,
       date - first_airing + 1 - day_num_increment AS days_skipped
FROM ${spine}
JOIN (SELECT advertiser_id, min(airing_date) AS first_airing FROM airings GROUP BY ALL)
    USING (advertiser_id)
