SELECT txn_id, class_label, count(*) OVER () / (2 * count(*) OVER (PARTITION BY class_label)) AS row_weight
FROM card_txns
WHERE class_label IN (0, 1)
