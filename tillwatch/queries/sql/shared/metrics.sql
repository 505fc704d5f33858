-- ROC AUC comes from the frauds' mid-ranks, as in the Mann-Whitney test.
metrics AS (
    SELECT *, tn + fp + fn + tp AS n_rows, fn + tp AS fraud_rows,
           (fraud_ranks - fraud_rows * (fraud_rows + 1) / 2) / nullif(fraud_rows * (tn + fp), 0) AS auc_roc,
           (tp + tn) / n_rows AS accuracy,
           if(tp = 0, 0, tp / (tp + fp)) AS precision_fraud,
           if(tp = 0, 0, tp / (tp + fn)) AS recall_fraud,
           if(tp = 0, 0, 2 * tp / (2 * tp + fp + fn)) AS f1_fraud
    FROM (
        SELECT grouping_key, sum(mid_rank) FILTER (class_label = 1) AS fraud_ranks,
               count(*) FILTER (class_label = 0 AND score <= 0.5) AS tn,
               count(*) FILTER (class_label = 0 AND score > 0.5) AS fp,
               count(*) FILTER (class_label = 1 AND score <= 0.5) AS fn,
               count(*) FILTER (class_label = 1 AND score > 0.5) AS tp
        FROM (
            SELECT *, (rank() OVER upwards + count(*) OVER upwards) / 2 AS mid_rank
            FROM judged
            WINDOW upwards AS (PARTITION BY grouping_key, class_label IN (0, 1) ORDER BY score)
        )
        GROUP BY ALL
    )
)
