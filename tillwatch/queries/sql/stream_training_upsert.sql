-- uses: live
SELECT txn_id, origin, merchant_id, COLUMNS('^(time_s|v\d+|amount)$'), class_label
FROM (SELECT *, 'history' AS origin FROM card_txns UNION ALL BY NAME SELECT *, 'live' AS origin FROM live)
WHERE class_label IN (0, 1) AND isfinite(COLUMNS('^(time_s|v\d+|amount)$'))
QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY origin = 'live' DESC) = 1
