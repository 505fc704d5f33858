entries AS (
    SELECT study_id, trial_no, entry_kind, entry_name, record_id, entry_text,
           if(entry_kind = 'metric'
                  AND regexp_full_match(entry_text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                  AND isfinite(try_cast(entry_text AS double)),
              try_cast(entry_text AS double), NULL) AS metric_value
    FROM run_records
    QUALIFY row_number() OVER (
        PARTITION BY study_id, trial_no, entry_kind, entry_name ORDER BY logged_ts DESC, record_id DESC
    ) = 1
)
