features AS (
    SELECT n AS position,
           CASE n WHEN 0 THEN 'time_s' WHEN 29 THEN 'amount' ELSE 'v' || n END AS feature_name,
           CASE n WHEN 0 THEN 'Time' WHEN 29 THEN 'Amount' ELSE 'V' || n END AS raw_name
    FROM range(30) AS numbers(n)
)
