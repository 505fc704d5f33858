daily_feature_drift AS (
    SELECT event_day, feature_name, n_values, current_mean, current_std,
           if(current_std + reference_std IS NULL, NULL,
              greatest(abs(current_mean - reference_mean), abs(current_std - reference_std))
                  / (reference_std + 1e-6)) AS drift_score,
           coalesce(drift_score > 0.1, false) AS drifted
    FROM (
        SELECT event_day, feature_name, count(value) AS n_values, avg(value) AS current_mean,
               stddev_samp(value) AS current_std
        FROM live_values
        GROUP BY ALL
    ) JOIN history_profile USING (feature_name)
)
