judged AS (SELECT struct_pack(model_version, scored_day) AS grouping_key, score, class_label FROM outcomes)
