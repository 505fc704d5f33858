-- uses: outcomes, judged_by_version, metrics
WITH classes AS (
    SELECT grouping_key AS model_version, 'fraud' AS line_name, precision_fraud AS precision_value,
           recall_fraud AS recall_value, f1_fraud AS f1_value, fraud_rows AS support, accuracy
    FROM metrics
    UNION ALL
    SELECT grouping_key, 'normal', if(tn = 0, 0, tn / (tn + fn)), if(tn = 0, 0, tn / (tn + fp)),
           if(tn = 0, 0, 2 * tn / (2 * tn + fp + fn)), tn + fp, accuracy
    FROM metrics
)
SELECT * FROM classes
UNION ALL
SELECT model_version, 'macro_avg', avg(COLUMNS('_value$')), sum(support)::bigint, accuracy
FROM classes
GROUP BY model_version, accuracy
UNION ALL
SELECT model_version, 'weighted_avg', sum(COLUMNS('_value$') * support) / sum(support),
       sum(support)::bigint, accuracy
FROM classes
GROUP BY model_version, accuracy
