largest_decays AS (
    SELECT grouping_key, max((baseline_value - current_value) / (baseline_value + 1e-6)) AS max_decay
    FROM metrics UNPIVOT (current_value FOR metric_name IN (auc_roc, precision_fraud, recall_fraud, f1_fraud))
    JOIN expected_metrics USING (metric_name)
    GROUP BY ALL
)
