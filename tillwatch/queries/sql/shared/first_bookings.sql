first_bookings AS (
    SELECT min(txn_id) AS txn_id, arg_min_null(merchant_id, txn_id) AS merchant_id,
           * EXCLUDE (txn_id, merchant_id), count(*) AS n_copies
    FROM history_without_nan
    GROUP BY ALL
)
