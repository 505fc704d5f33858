-- uses: entries
WITH winners AS (
    SELECT study_id, count(*) AS finished_trials,
           first(trial_no ORDER BY metric_value DESC, trial_no) AS trial_no, max(metric_value) AS val_recall
    FROM entries
    WHERE trial_no >= 1 AND entry_name = 'val_recall' AND metric_value IS NOT NULL
    GROUP BY ALL
),
settings AS (SELECT *, if(entry_kind = 'param', entry_text, NULL) AS setting FROM entries)
SELECT study_id, finished_trials, trial_no, val_recall,
       max(metric_value) FILTER (entry_name = 'val_auc') AS val_auc,
       max(setting) FILTER (entry_name = 'n_estimators') AS n_estimators,
       max(setting) FILTER (entry_name = 'max_depth') AS max_depth,
       max(setting) FILTER (entry_name = 'min_samples_split') AS min_samples_split,
       max(setting) FILTER (entry_name = 'min_samples_leaf') AS min_samples_leaf,
       max(setting) FILTER (entry_name = 'class_weight') AS class_weight,
       max(setting) FILTER (entry_name = 'threshold') AS threshold
FROM winners JOIN settings USING (study_id, trial_no)
GROUP BY ALL
