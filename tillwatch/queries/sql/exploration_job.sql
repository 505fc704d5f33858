-- uses: features, history_values, history_columns, history_without_nan, first_bookings, label_correlations
WITH distinct_rows AS (
    SELECT class_label, n_copies, if(isfinite(amount), amount, NULL) AS dollars,
           if(isfinite(time_s), time_s, NULL) AS elapsed
    FROM first_bookings
)
SELECT sum(if(class_label = 0, n_copies, 0))::bigint AS normal_rows,
       sum(if(class_label = 1, n_copies, 0))::bigint AS fraud_rows,
       100 * fraud_rows / nullif(normal_rows + fraud_rows, 0) AS fraud_pct,
       normal_rows / nullif(fraud_rows, 0) AS imbalance_ratio,
       (SELECT count(*) FROM history_columns WHERE cell IS NULL OR isnan(cell)) AS missing_values,
       (SELECT first(feature_name ORDER BY abs(correlation) DESC, position) FROM label_correlations)
           AS strongest_feature,
       (SELECT first(feature_name ORDER BY correlation, position) FROM label_correlations)
           AS most_negative_feature,
       sum(n_copies - 1)::bigint AS duplicate_rows, count(*) AS n_rows,
       avg(dollars) FILTER (class_label = 0) AS mean_amount_normal,
       avg(dollars) FILTER (class_label = 1) AS mean_amount_fraud,
       min(dollars) AS min_amount, max(dollars) AS max_amount,
       min(elapsed) AS min_time, max(elapsed) AS max_time, (max_time - min_time) / 3600 AS duration_hours
FROM distinct_rows
