-- uses: history_values, history_columns
SELECT a.column_name AS column_a, b.column_name AS column_b, count(a.value + b.value) AS n_pairs,
       nullif(corr(a.value, b.value), 'NaN'::double) AS correlation
FROM history_columns AS a JOIN history_columns AS b USING (txn_id)
GROUP BY ALL
