baseline AS (SELECT * FROM training_runs ORDER BY run_id DESC LIMIT 1)
