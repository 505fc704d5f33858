export_lines AS (
    SELECT file_id, line_no,
           if(regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^",]*),)+'),
              list_transform(regexp_extract_all(raw_line || ',', '("([^"]|"")*"|[^",]*),', 1),
                             lambda field: if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)),
              NULL) AS fields
    FROM csv_lines
    WHERE raw_line <> ''
),
headers AS (
    SELECT file_id, coalesce(fields, []) AS names
    FROM (SELECT DISTINCT file_id FROM csv_lines)
    LEFT JOIN (FROM export_lines WHERE line_no = 1) USING (file_id)
)
