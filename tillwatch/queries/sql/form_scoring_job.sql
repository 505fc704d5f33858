-- uses: form_fields, form_cells, forest_scores
WITH typed AS (
    SELECT row_id, max(cell) FILTER (feature_name = 'time_s') AS user_time,
           max(cell) FILTER (feature_name = 'amount') AS user_amount
    FROM cells
    GROUP BY ALL
)
SELECT entry_id, score IS NOT NULL AS accepted, user_time, user_amount, user_amount > 10000 AS overridden,
       if(overridden, 0.9, score) AS fraud_probability, 1 - fraud_probability AS normal_probability,
       100 * greatest(fraud_probability, normal_probability) AS confidence_pct,
       (fraud_probability > 0.5)::int AS prediction,
       CASE prediction WHEN 1 THEN 'FRAUDULENT TRANSACTION' WHEN 0 THEN 'NORMAL TRANSACTION' END AS verdict
FROM (SELECT DISTINCT entry_id FROM form_entries)
LEFT JOIN (FROM typed JOIN serving_scores USING (row_id)) ON row_id = entry_id
