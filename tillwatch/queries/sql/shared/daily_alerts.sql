daily_alerts AS (
    SELECT event_day, nullif(alert_level, 'low') AS drift_alert,
           if(max_decay > 0.05, 'high', NULL) AS decay_alert,
           if(max_decay > 0.05, 'RETRAIN_MODEL', NULL) AS recommendation,
           (alert_level <> 'low')::int + (max_decay > 0.05)::int AS total_alerts,
           (alert_level = 'high')::int + (max_decay > 0.05)::int AS high_alerts,
           if(total_alerts > 0, 'WARNING', 'HEALTHY') AS overall_status
    FROM daily_verdicts JOIN largest_decays ON grouping_key = event_day
)
