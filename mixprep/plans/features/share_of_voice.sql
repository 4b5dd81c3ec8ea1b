-- Per spine day, an advertiser's own and its rivals' audience, weighted by its networks.
WITH audiences AS (
    SELECT advertiser_id, network, airing_date AS date, sum(impressions) AS audience
    FROM (
        FROM airings
        QUALIFY row_number() OVER (PARTITION BY airing_id ORDER BY received_at DESC) = 1
    )
    WHERE airing_date IS NOT NULL AND network IS NOT NULL AND impressions > 0
    GROUP BY ALL
), weights AS (
    SELECT advertiser_id, network,
           sum(audience) / sum(sum(audience)) OVER (PARTITION BY advertiser_id) AS weight
    FROM audiences
    GROUP BY advertiser_id, network
), pressures AS (
    SELECT s.advertiser_id, s.date,
           coalesce(sum(weight * audience) FILTER (a.advertiser_id = s.advertiser_id), 0) AS own,
           coalesce(sum(weight * audience) FILTER (a.advertiser_id <> s.advertiser_id), 0) AS rival
    FROM ${spine} AS s
    JOIN weights w USING (advertiser_id)
    LEFT JOIN audiences a ON a.network = w.network AND a.date = s.date
    GROUP BY ALL
)
SELECT advertiser_id, date, own AS own_pressure, rival AS rival_pressure,
       own / nullif(own + rival, 0) AS share_of_voice
FROM pressures
