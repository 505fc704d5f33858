scored_rows AS (SELECT entry_id AS row_id FROM form_fields GROUP BY entry_id HAVING bool_and(outcome = 'ok')),
cells AS (
    SELECT row_id, if(field_name = 'time', 'time_s', 'amount') AS feature_name, parsed_value AS cell
    FROM form_fields JOIN scored_rows ON row_id = entry_id
)
