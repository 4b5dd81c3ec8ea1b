-- Each advertiser's KPI days from its earliest airing on, numbered.
SELECT advertiser_id, date, sales, visits, leads,
       row_number() OVER (PARTITION BY advertiser_id ORDER BY date) AS day_num_increment,
       isodow(date) AS weekday
FROM ${current_kpi} AS k
WHERE date >= (SELECT min(airing_date) FROM airings a WHERE a.advertiser_id = k.advertiser_id)
