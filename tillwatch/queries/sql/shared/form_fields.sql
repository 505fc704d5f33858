form_fields AS (
    SELECT entry_id, field_name, text,
           if(regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                  AND isfinite(try_cast(text AS double)), try_cast(text AS double), NULL) AS parsed_value,
           CASE WHEN coalesce(text, '') = '' THEN 'required'
                WHEN parsed_value IS NULL THEN 'not_numeric'
                WHEN parsed_value < 0 THEN 'below_min'
                WHEN parsed_value > if(field_name = 'time', 1000, 1000000) THEN 'above_max'
                ELSE 'ok' END AS outcome
    FROM (
        SELECT entry_id, 'time' AS field_name, time_text AS text FROM form_entries
        UNION
        SELECT entry_id, 'amount', amount_text FROM form_entries
    )
)
