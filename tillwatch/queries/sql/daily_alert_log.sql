-- uses: baseline, live, history_values, live_values, history_profile, daily_feature_drift, daily_verdicts
-- uses: live_cells, forest_scores, judged_live_by_day, metrics, expected_metrics, largest_decays
-- uses: daily_alerts
SELECT * FROM daily_alerts
