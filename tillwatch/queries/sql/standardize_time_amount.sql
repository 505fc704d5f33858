WITH known AS (
    SELECT txn_id, if(isfinite(time_s), time_s, NULL) AS t, if(isfinite(amount), amount, NULL) AS a
    FROM card_txns
)
SELECT txn_id, (t - avg(t) OVER ()) / coalesce(nullif(stddev_pop(t) OVER (), 0), 1) AS time_z,
       (a - avg(a) OVER ()) / coalesce(nullif(stddev_pop(a) OVER (), 0), 1) AS amount_z
FROM known
