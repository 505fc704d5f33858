scored_rows AS (SELECT txn_id AS row_id FROM live),
cells AS (SELECT txn_id AS row_id, feature_name, cell FROM live_values WHERE NOT isnan(cell))
