-- uses: features, request_cells
WITH slots AS (SELECT row_id, unnest(range(30)) AS position FROM scored_rows),
vectors AS (
    SELECT row_id AS request_id, list(coalesce(cell, 0) ORDER BY position) AS x
    FROM slots JOIN features USING (position) LEFT JOIN cells USING (row_id, feature_name)
    GROUP BY ALL
)
SELECT request_id, coalesce(fault, 'aligned') AS status,
       if(fault IS NULL, n_supplied, NULL)::int AS n_supplied,
       if(fault IS NULL, n_ignored, NULL)::int AS n_ignored,
       x[1] AS time_s, x[2] AS v1, x[3] AS v2, x[4] AS v3, x[5] AS v4, x[6] AS v5,
       x[7] AS v6, x[8] AS v7, x[9] AS v8, x[10] AS v9, x[11] AS v10, x[12] AS v11,
       x[13] AS v12, x[14] AS v13, x[15] AS v14, x[16] AS v15, x[17] AS v16, x[18] AS v17,
       x[19] AS v18, x[20] AS v19, x[21] AS v20, x[22] AS v21, x[23] AS v22, x[24] AS v23,
       x[25] AS v24, x[26] AS v25, x[27] AS v26, x[28] AS v27, x[29] AS v28, x[30] AS amount
FROM request_checks LEFT JOIN vectors USING (request_id)
