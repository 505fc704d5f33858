-- uses: features, request_cells, forest_scores
SELECT request_id, coalesce(fault, 'scored') AS status, score AS fraud_probability,
       (score >= 0.105)::int AS prediction
FROM request_checks LEFT JOIN serving_scores ON row_id = request_id
