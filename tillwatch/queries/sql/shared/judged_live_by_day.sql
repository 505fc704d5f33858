judged AS (
    SELECT event_day AS grouping_key, score, class_label FROM serving_scores JOIN live ON row_id = txn_id
)
