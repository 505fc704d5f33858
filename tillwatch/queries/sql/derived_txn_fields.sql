-- uses: live
SELECT txn_id, ln(1 + if(isfinite(amount) AND amount > -1, amount, NULL)) AS log_amount,
       if(isfinite(amount), abs(amount), NULL) AS abs_amount,
       if(isfinite(amount), least(greatest(amount, 0), 25691.16), NULL) AS clipped_amount,
       if(isfinite(time_s), time_s / 3600, NULL) AS elapsed_hours,
       strftime(event_ts, '%Y-%m-%dT%H:%M:%S') AS event_iso, strftime(event_ts, '%Y%m%d_%H%M%S') AS time_key
FROM live
