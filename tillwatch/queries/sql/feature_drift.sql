-- uses: live, history_values, live_values, history_profile, overall_feature_drift
SELECT * FROM overall_feature_drift
