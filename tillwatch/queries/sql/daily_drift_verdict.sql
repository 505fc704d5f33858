-- uses: baseline, live, history_values, live_values, history_profile, daily_feature_drift, daily_verdicts
SELECT * FROM daily_verdicts
