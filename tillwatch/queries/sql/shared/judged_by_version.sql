judged AS (SELECT model_version AS grouping_key, score, class_label FROM outcomes)
