history_columns AS (
    SELECT txn_id, feature_name AS column_name, cell, value FROM history_values
    UNION ALL
    SELECT txn_id, 'class_label', class_label, class_label FROM card_txns
)
