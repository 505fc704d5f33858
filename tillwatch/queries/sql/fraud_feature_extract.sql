-- uses: history_without_nan
SELECT * EXCLUDE (merchant_id, class_label) FROM history_without_nan WHERE class_label = 1
