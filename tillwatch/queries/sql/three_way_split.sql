WITH sizes AS (
    SELECT count(*) AS n, count(*) FILTER (class_label = 1) AS frauds,
           (n + 4) // 5 AS n_test, (2 * n_test * frauds + n) // greatest(2 * n, 1) AS test_frauds,
           n - n_test AS rest, (rest + 3) // 4 AS n_validation,
           (2 * n_validation * (frauds - test_frauds) + rest) // greatest(2 * rest, 1) AS validation_frauds
    FROM card_txns
    WHERE class_label IN (0, 1)
),
splits AS (
    SELECT unnest(['test', 'validation', 'train']) AS split_name,
           unnest([n_test, n_validation, rest - n_validation]) AS n_rows,
           unnest([test_frauds, validation_frauds, frauds - test_frauds - validation_frauds]) AS fraud_rows
    FROM sizes
)
SELECT split_name, n_rows, n_rows - fraud_rows AS normal_rows, fraud_rows,
       fraud_rows / nullif(n_rows, 0) AS fraud_rate
FROM splits
