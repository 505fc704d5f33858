-- uses: export_lines
WITH labelled AS (
    SELECT file_id, names, line_no, fields[list_position(names, 'Class')] AS text,
           if(len(fields) = len(names)
                  AND regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                  AND isfinite(try_cast(text AS double)), try_cast(text AS double), NULL) AS label
    FROM headers LEFT JOIN (FROM export_lines WHERE line_no > 1) USING (file_id)
)
SELECT file_id, len(names)::int AS n_columns, count(line_no) AS n_rows, count(DISTINCT label) AS n_labels,
       count(*) FILTER (label = 1) AS fraud_rows, fraud_rows / nullif(count(label), 0) AS fraud_rate,
       CASE WHEN n_rows = 0 THEN 'empty'
            WHEN NOT list_contains(names, 'Class') THEN 'no_label_column'
            WHEN NOT list_has_all(names, ['Time', 'Amount']) THEN 'missing_columns'
            WHEN n_labels <> 2 THEN 'not_two_classes'
            WHEN fraud_rows = 0 THEN 'no_fraud'
            ELSE 'ok' END AS verdict
FROM labelled
GROUP BY file_id, names
