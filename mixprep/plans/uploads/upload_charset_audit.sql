-- Per uploaded file, the lines whose bytes speak against its declared charset.
WITH lines AS (
    SELECT upload_id, file_kind, line_no,
           regexp_matches(hex(line_bytes), '^(..)*[89A-F]') AS beyond_ascii,
           beyond_ascii
               AND (try(decode(line_bytes)) IS NOT NULL) = (file_charset = 'ISO-8859-1') AS suspect
    FROM upload_lines
)
SELECT upload_id, file_kind, count(*) AS line_count,
       count(*) FILTER (beyond_ascii) AS non_ascii_count,
       count(*) FILTER (suspect) AS suspect_count,
       min(line_no) FILTER (suspect) AS first_suspect_line,
       CASE WHEN non_ascii_count = 0 THEN 'ascii'
            WHEN suspect_count = 0 THEN 'consistent'
            WHEN suspect_count = non_ascii_count THEN 'wrong_charset'
            ELSE 'mixed' END AS finding
FROM lines
GROUP BY upload_id, file_kind
