-- uses: features, history_values, example_cells, forest_scores
WITH loadable AS (SELECT model_version FROM model_versions SEMI JOIN model_nodes USING (model_version)),
example AS (SELECT min(row_id) AS row_id FROM scored_rows)
SELECT model_version, (position + 1)::int AS field_no, 'input' AS direction, feature_name AS field_name,
       'double' AS field_type, cell AS example_value
FROM loadable, features LEFT JOIN (FROM cells SEMI JOIN example USING (row_id)) USING (feature_name)
UNION ALL
SELECT model_version, 31, 'output', 'prediction', 'int', (score > 0.5)::double
FROM loadable LEFT JOIN (FROM forest_scores SEMI JOIN example USING (row_id)) USING (model_version)
