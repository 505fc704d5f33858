-- uses: baseline, history_values, history_without_nan, first_bookings
WITH counted AS (
    SELECT count(*) AS n_rows, 30 AS num_features, avg(class_label) AS fraud_rate,
           (SELECT count(*) FROM history_values WHERE cell IS NULL OR isnan(cell))
               + count(*) - count(class_label) AS missing_values,
           count(*) - (SELECT count(*) FROM first_bookings) AS duplicate_rows,
           count(*) FILTER (amount < 0) AS negative_amounts, count(*) FILTER (time_s < 0) AS negative_times,
           (SELECT nullif(b.fraud_rate, 0) FROM baseline AS b) AS earlier_rate,
           (SELECT b.num_features FROM baseline AS b) AS earlier_features
    FROM card_txns
)
SELECT * EXCLUDE (earlier_rate, earlier_features),
       coalesce(fraud_rate < 0.001 OR fraud_rate > 0.1, false) AS unusual_rate,
       abs(fraud_rate - earlier_rate) / earlier_rate AS rate_drift,
       coalesce(earlier_features <> 30, false) AS features_changed,
       coalesce(rate_drift > 0.1, false) OR features_changed AS drift_detected,
       missing_values = 0 AND NOT features_changed AS is_valid
FROM counted
