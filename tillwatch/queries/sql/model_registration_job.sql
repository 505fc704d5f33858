-- uses: entries, study_metrics
SELECT model_version, study_id, current_stage, false AS is_new FROM model_versions
UNION ALL
SELECT (SELECT coalesce(max(model_version), 0) FROM model_versions)
           + row_number() OVER (ORDER BY last_logged_ts, study_id),
       study_id, 'Staging', true
FROM study_metrics
JOIN (SELECT study_id, max(logged_ts) AS last_logged_ts FROM run_records GROUP BY ALL) USING (study_id)
ANTI JOIN model_versions USING (study_id)
WHERE auc_roc >= 0.85 AND recall_fraud >= 0.8
