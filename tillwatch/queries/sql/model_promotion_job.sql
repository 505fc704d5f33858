-- uses: live, live_values, live_cells, forest_scores, entries
WITH stages AS (
    SELECT max(model_version) FILTER (current_stage = 'Production') AS previous_version,
           max(model_version) FILTER (current_stage IN ('Production', 'Staging')) AS model_version
    FROM model_versions SEMI JOIN model_nodes USING (model_version)
),
study AS (FROM entries SEMI JOIN (FROM stages JOIN model_versions USING (model_version)) USING (study_id)),
best_trial AS (
    SELECT trial_no FROM study
    WHERE trial_no >= 1 AND entry_name = 'val_recall' AND metric_value IS NOT NULL
    ORDER BY metric_value DESC, trial_no
    LIMIT 1
),
tuned AS (
    SELECT coalesce(max(try_cast(entry_text AS double)), 0.5) AS threshold
    FROM study SEMI JOIN best_trial USING (trial_no)
    WHERE entry_kind = 'param' AND entry_name = 'threshold'
      AND regexp_full_match(entry_text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
      AND isfinite(try_cast(entry_text AS double))
)
SELECT row_id AS txn_id, previous_version, model_version, threshold, score AS fraud_probability,
       (score >= threshold)::int AS tuned_prediction, score >= 0.105 AS flagged
FROM forest_scores JOIN stages USING (model_version), tuned
