-- uses: outcomes, judged_by_version, points, metrics
WITH steps AS (
    SELECT grouping_key, frauds / all_frauds AS rise, tp / (tp + fp) AS height,
           lag(tp / (tp + fp), 1, 1) OVER (PARTITION BY grouping_key ORDER BY point_no) AS height_before
    FROM points
    WHERE all_frauds > 0 AND all_normals > 0
)
SELECT grouping_key AS model_version, n_rows, fraud_rows, auc_roc, sum(rise * height) AS auc_pr,
       sum(rise * (height + height_before) / 2) AS auc_pr_trapezoid
FROM metrics LEFT JOIN steps USING (grouping_key)
GROUP BY ALL
