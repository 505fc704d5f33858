-- uses: history_values, example_cells, forest_scores
SELECT (row_number() OVER (ORDER BY txn_id))::int AS example_no, txn_id, COLUMNS('^(time_s|v\d+|amount)$'),
       (score > 0.5)::int AS prediction
FROM card_txns JOIN serving_scores ON row_id = txn_id
