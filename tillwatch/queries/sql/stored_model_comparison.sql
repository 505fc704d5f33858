-- uses: live, live_values, live_cells, forest_scores, judged_live_by_version, metrics
SELECT model_version, current_stage, n_rows, auc_roc, precision_fraud, recall_fraud, f1_fraud,
       coalesce(auc_roc >= 0.85 AND recall_fraud >= 0.75, false) AS meets_criteria,
       auc_roc IS NOT NULL AND row_number() OVER (ORDER BY auc_roc DESC, model_version) = 1 AS is_best
FROM metrics JOIN model_versions ON grouping_key = model_version
