-- uses: live, live_values, live_cells, forest_scores
SELECT row_id AS txn_id, model_version, (30 - count(cell))::int AS n_filled, score AS fraud_probability,
       1 - score AS normal_probability, (score > 0.5)::int AS prediction, score >= 0.105 AS flagged
FROM serving_scores LEFT JOIN cells USING (row_id)
GROUP BY row_id, model_version, score
