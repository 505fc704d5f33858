SELECT count(*) AS n_rows, 30 AS num_features, count(DISTINCT class_label) AS n_labels,
       count(*) FILTER (class_label = 1) AS fraud_rows, avg(class_label) AS fraud_rate,
       n_labels = 2 AND fraud_rows > 0 AS passed
FROM card_txns
