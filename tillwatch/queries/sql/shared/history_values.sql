history_values AS (
    SELECT txn_id, merchant_id, class_label, feature_name, cell, if(isfinite(cell), cell, NULL) AS value
    FROM card_txns UNPIVOT INCLUDE NULLS (cell FOR feature_name IN (COLUMNS('^(time_s|v\d+|amount)$')))
)
