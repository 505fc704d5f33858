live AS (SELECT DISTINCT ON (txn_id) *, event_ts::date AS event_day FROM live_txns)
