-- uses: entries, study_metrics
SELECT *, auc_roc >= 0.85 AND recall_fraud >= 0.75 AS meets_criteria,
       if(recall_fraud < 0.8, 'FAIL', 'PASS') AS recall_check,
       abs(auc_roc - cv_mean_auc) / nullif(cv_mean_auc, 0) AS overfit_ratio,
       if(overfit_ratio > 0.1, 'WARNING', 'PASS') AS overfit_check,
       meets_criteria AND recall_check = 'PASS' AS is_ready
FROM study_metrics
