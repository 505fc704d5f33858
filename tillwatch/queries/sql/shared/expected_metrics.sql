expected_metrics AS (
    UNPIVOT (
        SELECT coalesce(auc_roc, 0.85) AS auc_roc, coalesce(precision_fraud, 0.8) AS precision_fraud,
               coalesce(recall_fraud, 0.75) AS recall_fraud, f1_fraud
        FROM baseline
    ) ON COLUMNS(*) INTO NAME metric_name VALUE baseline_value
)
