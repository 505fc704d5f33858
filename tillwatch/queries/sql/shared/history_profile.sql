history_profile AS (
    SELECT feature_name, avg(value) AS reference_mean, stddev_samp(value) AS reference_std
    FROM history_values
    GROUP BY ALL
)
