-- uses: outcomes, judged_by_version, metrics
SELECT grouping_key AS model_version, tn, fp, fn, tp, accuracy, precision_fraud, recall_fraud, f1_fraud,
       if(tn = 0, 0, tn / (tn + fp)) AS specificity, if(fp = 0, 0, fp / (tn + fp)) AS false_positive_rate,
       if(fn = 0, 0, fn / (tp + fn)) AS false_negative_rate
FROM metrics
