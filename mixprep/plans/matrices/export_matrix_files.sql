-- The header and control totals that each advertiser's file must have.
WITH files AS (
    SELECT advertiser_id,
           concat_ws(
               ',', 'Local_Cover_Up_Raw,Program_Raw,Satellite_Variable_Raw,National_Raw',
               if(count(vod_raw) > 0, 'VOD_Raw', NULL),
               if(count(ott_raw) > 0, 'OTT_Raw', NULL),
               if(count(hulu_raw) > 0, 'Hulu_Raw', NULL),
               if(count(other_tv_raw) > 0, 'Other_TV_Raw', NULL),
               'KPI_Raw'
           ) AS header,
           count(*) AS row_count, min(date) AS first_date, max(date) AS last_date,
           sum(national_raw)::DECIMAL(28, 2) AS national_total,
           sum(kpi_raw)::DECIMAL(28, 2) AS kpi_total
    FROM ${dense_matrix}
    GROUP BY advertiser_id
)
SELECT * REPLACE (
    ',Date,dayNumIncrement,Monday,Tuesday,Wednesday,Thursday,Friday,Saturday,'
        || header || ',' || replace(header, '_Raw', '_Log') AS header
)
FROM files
