-- Runs of campaign days without sales, found by listing every day.
WITH tv AS (
    SELECT advertiser_id, airing_date AS date, count(*) AS airing_count, sum(cost) AS cost
    FROM ${valued_airings}
    WHERE airing_date IS NOT NULL
    GROUP BY ALL
),
campaign AS (
    SELECT advertiser_id,
           unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM tv
    GROUP BY advertiser_id
),
missing AS (
    SELECT advertiser_id, date, airing_count, cost,
           date - row_number() OVER (PARTITION BY advertiser_id ORDER BY date)::INTEGER AS island
    FROM campaign
    LEFT JOIN tv USING (advertiser_id, date)
    LEFT JOIN ${current_kpi} USING (advertiser_id, date)
    WHERE sales IS NULL
)
SELECT advertiser_id, min(date) AS gap_start, max(date) AS gap_end, count(*)::INTEGER AS gap_days,
       coalesce(sum(airing_count), 0)::BIGINT AS airing_count,
       coalesce(sum(cost), 0)::DECIMAL(28, 2) AS cost
FROM missing
GROUP BY advertiser_id, island
