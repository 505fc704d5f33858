-- uses: features, history_values
WITH known AS (FROM history_values WHERE value IS NOT NULL AND class_label IN (0, 1)),
strongest AS (
    SELECT feature_name
    FROM known JOIN features USING (feature_name)
    GROUP BY feature_name, position
    HAVING isfinite(corr(value, class_label))
    ORDER BY abs(corr(value, class_label)) DESC, position
    LIMIT 6
),
ranges AS (
    SELECT feature_name, class_label, count(*) AS total, if(min(value) = max(value), 0.5, 0) AS padding,
           min(value) - padding AS lo, max(value) + padding AS hi
    FROM known SEMI JOIN strongest USING (feature_name)
    GROUP BY feature_name, class_label
),
counts AS (
    SELECT feature_name, class_label, least(floor((value - lo) / (hi - lo) * 30), 29)::int AS bin_no,
           count(*) AS n
    FROM known JOIN ranges USING (feature_name, class_label)
    GROUP BY ALL
)
SELECT feature_name, class_label, bin_no, lo AS range_low, (hi - lo) / 30 AS bin_width,
       coalesce(n, 0) AS n_values, n_values / (total * bin_width) AS density
FROM (SELECT *, unnest(range(30))::int AS bin_no FROM ranges)
LEFT JOIN counts USING (feature_name, class_label, bin_no)
