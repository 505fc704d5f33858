-- uses: form_fields
SELECT entry_id, field_name, outcome, parsed_value,
       bool_and(outcome = 'ok') OVER (PARTITION BY entry_id) AS entry_valid
FROM form_fields
