-- uses: live, live_values, live_cells, forest_scores
WITH grid AS (
    SELECT threshold_pct,
           count(*) FILTER (class_label = 1 AND score >= threshold_pct / 100) AS tp,
           count(*) FILTER (class_label = 0 AND score >= threshold_pct / 100) AS fp,
           count(*) FILTER (class_label = 1) - tp AS fn,
           if(tp = 0, 0, 2 * tp / (2 * tp + fp + fn)) AS f1_fraud
    FROM (SELECT *, unnest(range(10, 90, 5))::int AS threshold_pct FROM serving_scores JOIN live ON row_id = txn_id)
    GROUP BY threshold_pct
)
SELECT *, if(first(f1_fraud) OVER best > 0, first(threshold_pct) OVER best / 100, 0.105) AS best_threshold
FROM grid
WINDOW best AS (ORDER BY f1_fraud DESC, threshold_pct)
