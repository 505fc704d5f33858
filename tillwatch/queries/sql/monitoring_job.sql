-- uses: baseline, live, history_values, live_values, history_profile, overall_feature_drift
-- uses: live_cells, forest_scores, judged_live_by_version, metrics, expected_metrics, largest_decays
WITH findings AS (
    SELECT *, (SELECT count(*)::int FROM overall_feature_drift WHERE drifted) AS drifted_features,
           (SELECT abs((SELECT avg(class_label) FROM live) - fraud_rate) / (fraud_rate + 1e-6) FROM baseline)
               AS rate_drift
    FROM metrics JOIN largest_decays USING (grouping_key)
    WHERE grouping_key IN (SELECT model_version FROM serving_scores)
)
SELECT drifted_features, rate_drift,
       CASE WHEN rate_drift > 0.1 OR drifted_features > 3 THEN 'high'
            WHEN drifted_features > 0 THEN 'medium' ELSE 'low' END AS drift_level,
       auc_roc, precision_fraud, recall_fraud, f1_fraud, max_decay, max_decay > 0.05 AS retrain,
       if(retrain OR drift_level <> 'low', 'WARNING', 'HEALTHY') AS overall_status
FROM findings
