-- uses: outcomes, judged_by_merchant, metrics
SELECT grouping_key.merchant_id, grouping_key.model_version, n_rows, fraud_rows, tp + fp AS flagged_rows,
       auc_roc, precision_fraud, recall_fraud, f1_fraud,
       (flagged_rows - fraud_rows) / n_rows AS prediction_bias
FROM metrics
