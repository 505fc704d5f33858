-- uses: history_values
WITH series AS (
    SELECT feature_name AS series_name, value
    FROM history_values
    WHERE value IS NOT NULL AND regexp_full_match(feature_name, 'time_s|amount|v\d|v1[0-2]')
    UNION ALL
    SELECT 'log_amount', ln(1 + value) FROM history_values WHERE feature_name = 'amount' AND value > -1
),
ranges AS (
    SELECT series_name, if(series_name LIKE 'v%', 30, 50) AS k,
           if(min(value) = max(value), 0.5, 0) AS padding,
           min(value) - padding AS lo, max(value) + padding AS hi
    FROM series
    GROUP BY series_name
),
counts AS (
    SELECT series_name, least(floor((value - lo) / (hi - lo) * k), k - 1)::int AS bin_no, count(*) AS n
    FROM series JOIN ranges USING (series_name)
    GROUP BY ALL
)
SELECT series_name, bin_no, lo AS range_low, (hi - lo) / k AS bin_width, coalesce(n, 0) AS n_values
FROM (SELECT *, unnest(range(k))::int AS bin_no FROM ranges)
LEFT JOIN counts USING (series_name, bin_no)
