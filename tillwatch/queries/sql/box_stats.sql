-- uses: history_values
WITH known AS (
    FROM history_values
    WHERE value IS NOT NULL AND class_label IN (0, 1) AND feature_name IN ('amount', 'time_s')
),
boxes AS (
    SELECT feature_name, class_label, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS q2,
           quantile_cont(value, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) - 1e-9 AS low_fence, q3 + 1.5 * (q3 - q1) + 1e-9 AS high_fence
    FROM known
    GROUP BY feature_name, class_label
)
SELECT feature_name, class_label, count(*) AS n_values, q1, q2, q3,
       least(min(value) FILTER (value >= low_fence), q1) AS whisker_low,
       greatest(max(value) FILTER (value <= high_fence), q3) AS whisker_high,
       count(*) FILTER (value < low_fence) AS outliers_low,
       count(*) FILTER (value > high_fence) AS outliers_high
FROM known JOIN boxes USING (feature_name, class_label)
GROUP BY feature_name, class_label, q1, q2, q3
