-- uses: baseline, outcomes
WITH days AS (
    SELECT model_version, scored_ts::date AS scored_day, count(DISTINCT prediction_id) AS n_rows,
           (SELECT fraud_rate FROM baseline) AS earlier_rate
    FROM prediction_log
    GROUP BY 1, 2
)
SELECT model_version, scored_day, n_rows,
       count(*) FILTER (class_label = 0 AND score <= 0.5) AS tn,
       count(*) FILTER (class_label = 0 AND score > 0.5) AS fp,
       count(*) FILTER (class_label = 1 AND score <= 0.5) AS fn,
       count(*) FILTER (class_label = 1 AND score > 0.5) AS tp,
       if(tp = 0, 0, tp / (tp + fp)) AS precision_fraud, if(tp = 0, 0, tp / (tp + fn)) AS recall_fraud,
       avg(class_label) AS fraud_rate, abs(fraud_rate - earlier_rate) / (earlier_rate + 1e-6) AS rate_drift,
       coalesce(rate_drift > 0.1, false) AS rate_drifted
FROM days LEFT JOIN outcomes USING (model_version, scored_day)
GROUP BY model_version, scored_day, n_rows, earlier_rate
