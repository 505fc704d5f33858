label_correlations AS (
    SELECT feature_name, position, corr(value, class_label) AS correlation
    FROM history_values JOIN features USING (feature_name)
    GROUP BY ALL
    HAVING isfinite(correlation)
)
