-- The sparse matrix on the days first reported at or after the day of the first logged airing.
WITH anchors AS (
    SELECT advertiser_id, first(airing_date ORDER BY airing_id, received_at) AS date
    FROM airings
    WHERE airing_date IS NOT NULL
    GROUP BY advertiser_id
),
places AS (
    SELECT advertiser_id, kpi_date AS date, min(kpi_row_id) AS place
    FROM kpi
    WHERE kpi_date IS NOT NULL
    GROUP BY ALL
),
starts AS (
    SELECT advertiser_id, place AS start FROM places JOIN anchors USING (advertiser_id, date)
),
-- An airing without a category on every KPI day puts all those days into the matrix.
padded AS (
    FROM airings UNION ALL BY NAME SELECT advertiser_id, date AS airing_date FROM places
),
every_day AS (WITH airings AS (FROM padded) FROM ${sparse_matrix})
SELECT advertiser_id,
       row_number() OVER (PARTITION BY advertiser_id ORDER BY place) - 1 AS row_index,
       every_day.* EXCLUDE (advertiser_id)
FROM every_day
JOIN places USING (advertiser_id, date)
JOIN starts USING (advertiser_id)
WHERE place >= start
