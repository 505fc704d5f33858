SELECT 0 AS age, (SELECT coalesce(max(run_id), 0) + 1 FROM training_runs) AS run_id,
       count(*) AS num_samples, 30 AS num_features, avg(class_label) AS fraud_rate,
       avg(amount) FILTER (isfinite(amount)) AS mean_amount,
       avg(amount) FILTER (isfinite(amount) AND class_label = 0) AS mean_amount_normal,
       avg(amount) FILTER (isfinite(amount) AND class_label = 1) AS mean_amount_fraud
FROM card_txns
UNION ALL BY NAME
SELECT (row_number() OVER (ORDER BY run_id DESC))::int AS age, run_id, num_samples, num_features, fraud_rate
FROM training_runs
QUALIFY age <= 5
