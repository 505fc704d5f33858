-- uses: outcomes
WITH ranges AS (
    SELECT model_version, class_label, count(*) AS total, if(min(score) = max(score), 0.5, 0) AS padding,
           min(score) - padding AS lo, max(score) + padding AS hi
    FROM outcomes
    GROUP BY model_version, class_label
),
counts AS (
    SELECT model_version, class_label, least(floor((score - lo) / (hi - lo) * 50), 49)::int AS bin_no,
           count(*) AS n
    FROM outcomes JOIN ranges USING (model_version, class_label)
    GROUP BY ALL
)
SELECT model_version, class_label, bin_no, lo AS range_low, (hi - lo) / 50 AS bin_width,
       coalesce(n, 0) AS n_values, n_values / (total * bin_width) AS density
FROM (SELECT *, unnest(range(50))::int AS bin_no FROM ranges)
LEFT JOIN counts USING (model_version, class_label, bin_no)
