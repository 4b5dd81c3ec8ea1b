-- Each advertiser's spine by date against its spine in feed order.
WITH starts AS (
    SELECT advertiser_id, min(airing_date) AS earliest_date,
           first(airing_date ORDER BY airing_id, received_at) AS anchor_date
    FROM airings
    WHERE airing_date IS NOT NULL
    GROUP BY ALL
),
days AS (
    SELECT advertiser_id, kpi_date, min(kpi_row_id) AS place
    FROM kpi
    WHERE kpi_date IS NOT NULL
    GROUP BY ALL
),
marked AS (
    SELECT s.*, anchor.place IS NOT NULL AS anchor_found, d.kpi_date >= earliest_date AS by_date,
           d.place >= anchor.place AS by_feed
    FROM starts AS s
    LEFT JOIN days AS anchor
        ON anchor.advertiser_id = s.advertiser_id AND anchor.kpi_date = s.anchor_date
    LEFT JOIN days AS d ON d.advertiser_id = s.advertiser_id
)
SELECT advertiser_id, earliest_date, anchor_date, count(*) FILTER (by_date) AS date_spine_days,
       anchor_found, if(anchor_found, count(*) FILTER (by_feed), NULL) AS feed_spine_days,
       anchor_found AND bool_and(by_date = by_feed) AS same_spine
FROM marked
GROUP BY advertiser_id, earliest_date, anchor_date, anchor_found
