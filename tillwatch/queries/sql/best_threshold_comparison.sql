-- uses: outcomes, judged_by_version, points
WITH rated AS (
    SELECT grouping_key, score, tp / (tp + fp) AS p, if(tp = 0, 0, tp / all_frauds) AS r FROM points
),
rules AS (
    SELECT grouping_key, 'optimal' AS rule_name,
           first(score ORDER BY 2 * p * r / (p + r + 1e-8) DESC, score) AS threshold
    FROM rated
    GROUP BY grouping_key
    UNION ALL
    SELECT DISTINCT grouping_key, 'default', 0.5 FROM rated
)
SELECT grouping_key AS model_version, rule_name, threshold,
       count(*) FILTER (class_label = 1 AND score >= threshold) AS tp,
       count(*) FILTER (class_label = 0 AND score >= threshold) AS fp,
       count(*) FILTER (class_label = 1 AND score < threshold) AS fn,
       if(tp = 0, 0, tp / (tp + fp)) AS precision_fraud, if(tp = 0, 0, tp / (tp + fn)) AS recall_fraud,
       if(tp = 0, 0, 2 * tp / (2 * tp + fp + fn)) AS f1_fraud
FROM judged JOIN rules USING (grouping_key)
GROUP BY grouping_key, rule_name, threshold
