-- Walks each of scored_rows down every tree. A feature without an entry in cells counts as 0.
walks AS (
    SELECT row_id, root.model_version, root.tree_no, 1::bigint AS node_no
    FROM (
        SELECT row_id, unnest((SELECT list(model_nodes) FROM model_nodes WHERE node_no = 1)) AS root
        FROM scored_rows
    )
    UNION ALL
    SELECT walks.row_id, model_version, tree_no, 2 * node_no + (coalesce(cell, 0) > split_at)::int
    FROM walks
    JOIN model_nodes USING (model_version, tree_no, node_no)
    LEFT JOIN cells ON cells.row_id = walks.row_id AND feature_name = split_feature
    WHERE NOT is_leaf
),
forest_scores AS (
    SELECT row_id, model_version, sum(fraud_share) / count(*) AS score
    FROM walks JOIN model_nodes USING (model_version, tree_no, node_no)
    WHERE is_leaf
    GROUP BY ALL
),
serving_scores AS (
    FROM forest_scores
    WHERE model_version = (
        SELECT max(model_version)
        FROM model_versions SEMI JOIN model_nodes USING (model_version)
        WHERE current_stage = 'Production'
    )
)
