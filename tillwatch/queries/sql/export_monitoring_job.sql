-- uses: baseline, features, export_lines, history_values, history_profile
WITH unchanged AS (
    SELECT file_id, names
    FROM headers, (SELECT list_append(feature_names, 'Class') AS expected FROM baseline)
    WHERE list_has_all(names, expected) AND list_has_all(expected, names)
),
counted_lines AS (FROM export_lines JOIN unchanged USING (file_id) WHERE line_no > 1 AND len(fields) = len(names)),
numbers AS (
    SELECT file_id, feature_name, fields[list_position(names, raw_name)] AS field, try_cast(field AS double) AS value
    FROM counted_lines, (SELECT feature_name, raw_name FROM features UNION ALL SELECT 'class_label', 'Class')
    WHERE regexp_full_match(field, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') AND isfinite(value)
),
drifted AS (
    SELECT file_id, feature_name
    FROM numbers JOIN history_profile USING (feature_name)
    GROUP BY file_id, feature_name, reference_mean, reference_std
    HAVING count(*) > 1
       AND greatest(abs(avg(value) - reference_mean), abs(stddev_samp(value) - reference_std))
           / (reference_std + 1e-6) > 0.1
),
rates AS (
    SELECT file_id, abs(avg(value) - fraud_rate) / (fraud_rate + 1e-6) AS rate_drift
    FROM numbers, baseline
    WHERE feature_name = 'class_label' AND value IN (0, 1)
    GROUP BY file_id, fraud_rate
),
figures AS (
    SELECT file_id, rate_drift,
           (SELECT count(*) FROM counted_lines WHERE counted_lines.file_id = unchanged.file_id) AS n_rows,
           (SELECT count(*) FROM drifted WHERE drifted.file_id = unchanged.file_id)::int AS drifted_features
    FROM unchanged LEFT JOIN rates USING (file_id)
)
SELECT file_id, n_rows, drifted_features, rate_drift,
       CASE WHEN n_rows IS NULL THEN 'schema_drift'
            WHEN drifted_features > 0 THEN 'distribution_drift'
            WHEN rate_drift > 0.1 THEN 'class_imbalance_drift' END AS drift_type,
       CASE WHEN n_rows IS NULL THEN 'critical'
            WHEN rate_drift > 0.1 OR drifted_features > 3 THEN 'high'
            WHEN drifted_features > 0 THEN 'medium'
            ELSE 'low' END AS alert_level,
       if(n_rows IS NULL, 'UPDATE_DATA_SCHEMA', NULL) AS recommendation
FROM headers LEFT JOIN figures USING (file_id)
