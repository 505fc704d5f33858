live_values AS (
    SELECT txn_id, merchant_id, event_day, class_label, feature_name, cell,
           if(isfinite(cell), cell, NULL) AS value
    FROM live UNPIVOT INCLUDE NULLS (cell FOR feature_name IN (COLUMNS('^(time_s|v\d+|amount)$')))
)
