daily_verdicts AS (
    SELECT event_day, n_rows, drifted_features, day_rate AS fraud_rate,
           abs(day_rate - earlier_rate) / (earlier_rate + 1e-6) AS rate_drift,
           CASE WHEN drifted_features > 0 THEN 'distribution_drift'
                WHEN rate_drift > 0.1 THEN 'class_imbalance_drift' END AS drift_type,
           CASE WHEN rate_drift > 0.1 OR drifted_features > 3 THEN 'high'
                WHEN drifted_features > 0 THEN 'medium' ELSE 'low' END AS alert_level
    FROM (
        SELECT event_day, count(*) AS n_rows, avg(class_label) AS day_rate,
               (SELECT fraud_rate FROM baseline) AS earlier_rate
        FROM live
        GROUP BY event_day
    )
    JOIN (
        SELECT event_day, count_if(drifted AND feature_name <> 'time_s')::int AS drifted_features
        FROM daily_feature_drift
        GROUP BY event_day
    ) USING (event_day)
)
