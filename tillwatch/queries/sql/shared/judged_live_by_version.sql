judged AS (
    SELECT model_version AS grouping_key, score, class_label
    FROM forest_scores JOIN live ON row_id = txn_id
    WHERE class_label IN (0, 1)
)
