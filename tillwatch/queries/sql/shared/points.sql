points AS (
    SELECT *, row_number() OVER downwards AS point_no,
           (sum(frauds) OVER downwards)::bigint AS tp, (sum(normals) OVER downwards)::bigint AS fp,
           (sum(frauds) OVER whole)::bigint AS all_frauds, (sum(normals) OVER whole)::bigint AS all_normals
    FROM (
        SELECT grouping_key, score, count(*) FILTER (class_label = 1) AS frauds,
               count(*) FILTER (class_label = 0) AS normals
        FROM judged
        GROUP BY ALL
    )
    WINDOW whole AS (PARTITION BY grouping_key), downwards AS (PARTITION BY grouping_key ORDER BY score DESC)
)
