-- uses: baseline, history_values
SELECT feature_name, count(value) AS n_values, avg(value) AS mean_value, stddev_samp(value) AS std_value,
       count(*) FILTER (class_label = 0) AS normal_rows, count(*) FILTER (class_label = 1) AS fraud_rows,
       (SELECT run_id FROM baseline) AS baseline_run_id,
       (SELECT fraud_rate FROM baseline) AS baseline_fraud_rate
FROM history_values
GROUP BY feature_name
