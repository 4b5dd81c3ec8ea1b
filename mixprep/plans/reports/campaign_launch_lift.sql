-- Per day from a first airing, the change in log sales against advertisers not yet on air.
WITH levels AS (
    SELECT advertiser_id, date, ln(sales::DOUBLE) AS level, launch
    FROM ${current_kpi}
    LEFT JOIN (SELECT advertiser_id, min(airing_date) AS launch FROM airings GROUP BY ALL)
        USING (advertiser_id)
    WHERE sales > 0
), changes AS (
    SELECT advertiser_id, eve.launch, eve.date AS eve_date, other.date,
           (other.date - eve.date - 1)::INT AS day_offset, other.level - eve.level AS change
    FROM levels eve JOIN levels other USING (advertiser_id)
    WHERE day_offset BETWEEN -14 AND 27 AND day_offset <> -1
), compared AS (
    SELECT t.advertiser_id, t.day_offset, t.change, avg(c.change) AS control
    FROM changes t JOIN changes c USING (eve_date, date)
    WHERE t.launch = t.eve_date + 1 AND (c.launch IS NULL OR c.launch > greatest(t.launch, t.date))
    GROUP BY ALL
)
SELECT day_offset, count(*) AS advertiser_count,
       if(abs(avg(change)) > 1e-9, avg(change), 0) AS mean_change,
       if(abs(avg(control)) > 1e-9, avg(control), 0) AS control_change,
       if(abs(avg(change - control)) > 1e-9, avg(change - control), 0) AS lift
FROM compared
GROUP BY day_offset
