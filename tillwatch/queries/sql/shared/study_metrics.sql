study_metrics AS (
    SELECT study_id, coalesce(auc, 0) AS auc_roc, coalesce(recall, 0) AS recall_fraud,
           coalesce(cv_auc, auc, 0) AS cv_mean_auc
    FROM (
        SELECT study_id,
               max(metric_value) FILTER (trial_no = 0 AND entry_name = 'auc_roc') AS auc,
               max(metric_value) FILTER (trial_no = 0 AND entry_name = 'recall_fraud') AS recall,
               max(metric_value) FILTER (trial_no = 0 AND entry_name = 'cv_mean_auc') AS cv_auc
        FROM entries
        GROUP BY ALL
    )
)
