-- uses: outcomes
WITH cuts AS (
    SELECT model_version, quantile_cont(amount, 0.9::double) FILTER (isfinite(amount)) AS amount_cut
    FROM outcomes
    GROUP BY ALL
),
marked AS (
    SELECT *, coalesce(isfinite(amount) AND amount > amount_cut, false) AS high_value
    FROM outcomes JOIN cuts USING (model_version)
)
SELECT model_version, avg((score > 0.5)::int) AS predicted_rate, avg(class_label) AS actual_rate,
       predicted_rate - actual_rate AS prediction_bias, amount_cut,
       count(*) FILTER (high_value) AS high_value_rows,
       avg(class_label) FILTER (high_value) AS high_value_fraud_rate,
       if(high_value_rows > 0, avg(class_label) FILTER (NOT high_value), NULL) AS low_value_fraud_rate
FROM marked
GROUP BY model_version, amount_cut
