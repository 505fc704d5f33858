-- uses: live, history_values, live_values, history_profile, daily_feature_drift
SELECT * FROM daily_feature_drift
