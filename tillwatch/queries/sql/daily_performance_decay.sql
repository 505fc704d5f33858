-- uses: baseline, expected_metrics, outcomes, judged_by_scored_day, metrics
WITH decays AS (
    SELECT grouping_key.model_version, grouping_key.scored_day, metric_name, current_value, baseline_value,
           (baseline_value - current_value) / (baseline_value + 1e-6) AS decay
    FROM metrics UNPIVOT (current_value FOR metric_name IN (auc_roc, precision_fraud, recall_fraud, f1_fraud))
    JOIN expected_metrics USING (metric_name)
)
SELECT *, max(decay) OVER (PARTITION BY model_version, scored_day) > 0.05 AS retrain,
       if(retrain, 'high', 'low') AS alert_level
FROM decays
