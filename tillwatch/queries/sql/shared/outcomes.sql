outcomes AS (
    SELECT DISTINCT ON (prediction_id) *, scored_ts::date AS scored_day
    FROM prediction_log
    -- Parquet statistics leave NaN out, and DuckDB skips a range check that they seem to settle.
    WHERE isfinite(score) AND score BETWEEN 0 AND 1 AND class_label IN (0, 1)
)
