scored_rows AS (
    SELECT txn_id AS row_id FROM history_values GROUP BY txn_id HAVING count(value) = 30 ORDER BY 1 LIMIT 5
),
cells AS (SELECT txn_id AS row_id, feature_name, cell FROM history_values)
