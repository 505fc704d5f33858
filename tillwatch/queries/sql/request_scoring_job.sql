-- uses: features, request_cells, forest_scores
SELECT request_id, coalesce(fault, 'scored') AS status, model_version, score AS fraud_probability,
       1 - score AS normal_probability, (score > 0.5)::int AS prediction, score > 0.5 AS is_fraud
FROM request_checks LEFT JOIN serving_scores ON row_id = request_id
