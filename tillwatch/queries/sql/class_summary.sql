WITH members AS (
    SELECT txn_id, if(isfinite(amount), amount, NULL) AS dollars,
           if(isfinite(time_s), time_s, NULL) AS elapsed,
           unnest(['all', CASE class_label WHEN 0 THEN 'normal' WHEN 1 THEN 'fraud' ELSE 'unlabelled' END])
               AS segment
    FROM card_txns
),
segments AS (
    SELECT segment, count(txn_id) AS n_rows, avg(dollars) AS mean_amount, min(dollars) AS min_amount,
           max(dollars) AS max_amount, (max(elapsed) - min(elapsed)) / 3600 AS duration_hours,
           (SELECT count(*) FROM card_txns WHERE class_label = 0) AS normals,
           (SELECT count(*) FROM card_txns WHERE class_label = 1) AS frauds
    FROM (VALUES ('normal'), ('fraud'), ('unlabelled'), ('all')) AS names(segment)
    LEFT JOIN members USING (segment)
    GROUP BY segment
)
SELECT segment, n_rows,
       if(segment IN ('normal', 'fraud'), 100 * n_rows / nullif(normals + frauds, 0), NULL) AS class_pct,
       if(segment = 'all', normals / nullif(frauds, 0), NULL) AS imbalance_ratio,
       mean_amount, min_amount, max_amount, duration_hours
FROM segments
