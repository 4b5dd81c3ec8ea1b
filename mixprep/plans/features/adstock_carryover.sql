-- Adstock as the sum of all earlier costs, each halved once for every day since.
WITH costs AS ${channel_costs},
days AS ${spine},
channels AS (
    SELECT advertiser_id, channel FROM costs
    UNION
    SELECT advertiser_id, unnest(['local_cover_up', 'program', 'satellite_variable', 'national'])
    FROM days
),
carried AS (
    SELECT d.advertiser_id, d.date, channels.channel,
           coalesce(sum(c.cost * pow(0.5, d.date - c.date)), 0) AS stock
    FROM days AS d
    JOIN channels USING (advertiser_id)
    LEFT JOIN costs AS c
        ON c.advertiser_id = d.advertiser_id AND c.channel = channels.channel AND c.date <= d.date
    GROUP BY ALL
)
SELECT advertiser_id, date, channel, if(stock < 1e-6, 0, stock) AS adstock FROM carried
