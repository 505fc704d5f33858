-- uses: features, export_lines
WITH bound AS (
    SELECT file_id, line_no, names, fields,
           (SELECT list(raw_name ORDER BY position) FROM features) || ['Class'] AS wanted
    FROM export_lines JOIN headers USING (file_id)
    WHERE line_no > 1
),
picked AS (
    SELECT *, list_transform(wanted, lambda name: trim(fields[list_position(names, name)], ' ')) AS texts
    FROM bound
),
checked AS (
    SELECT file_id, line_no,
           CASE WHEN NOT list_has_all(names, ['Time', 'Amount', 'Class']) THEN 'bad_header'
                WHEN len(fields) IS DISTINCT FROM len(names) THEN 'malformed'
                WHEN len(list_filter(texts, lambda text: text NOT IN ('', 'NA', 'NaN', 'null') AND NOT (
                         regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                         AND coalesce(isfinite(try_cast(text AS double)), false)))) > 0
                     OR try_cast(nullif(texts[31], 'NaN') AS double) NOT IN (0, 1) THEN 'bad_value'
                ELSE 'loaded' END AS status,
           if(status = 'loaded',
              list_transform(texts, lambda text: try_cast(nullif(text, 'NaN') AS double)), NULL) AS x
    FROM picked
)
SELECT file_id, line_no, status,
       x[1] AS time_s, x[2] AS v1, x[3] AS v2, x[4] AS v3, x[5] AS v4, x[6] AS v5,
       x[7] AS v6, x[8] AS v7, x[9] AS v8, x[10] AS v9, x[11] AS v10, x[12] AS v11,
       x[13] AS v12, x[14] AS v13, x[15] AS v14, x[16] AS v15, x[17] AS v16, x[18] AS v17,
       x[19] AS v18, x[20] AS v19, x[21] AS v20, x[22] AS v21, x[23] AS v22, x[24] AS v23,
       x[25] AS v24, x[26] AS v25, x[27] AS v26, x[28] AS v27, x[29] AS v28, x[30] AS amount,
       x[31]::int AS class_label
FROM checked
