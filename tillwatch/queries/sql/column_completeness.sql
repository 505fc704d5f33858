-- uses: history_values, history_columns
SELECT column_name, if(column_name = 'class_label', 'int', 'double') AS data_type, count(*) AS n_rows,
       count(*) FILTER (cell IS NULL) AS n_null, count(*) FILTER (isnan(cell)) AS n_nan,
       n_null + n_nan AS n_missing, n_rows - n_missing AS n_present, count(*) FILTER (cell < 0) AS n_negative
FROM history_columns
GROUP BY column_name
