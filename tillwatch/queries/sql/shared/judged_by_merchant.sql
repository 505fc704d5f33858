judged AS (
    SELECT struct_pack(merchant_id, model_version) AS grouping_key, score, class_label
    FROM outcomes
    WHERE merchant_id IS NOT NULL
)
