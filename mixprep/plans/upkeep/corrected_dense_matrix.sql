-- The zero-filled matrix with the corrected spots in place of the log.
WITH spots AS ${corrected_spots}
FROM (WITH airings AS (FROM spots) FROM ${dense_matrix})
