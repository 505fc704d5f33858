-- uses: form_fields
WITH cleaned AS (
    SELECT entry_id, field_name, regexp_replace(text, '[^0-9.-]', '', 'g') AS stripped,
           strpos(stripped, '.') AS point,
           left(stripped, point) || replace(substr(stripped, point + 1), '.', '') AS cleaned_text,
           regexp_extract(cleaned_text, '^-?(\d+\.?\d*|\.\d+)') AS number
    FROM form_fields
)
SELECT entry_id, field_name, cleaned_text,
       coalesce(try_cast(number AS decimal(38, 2))::varchar::double,
                if(isfinite(try_cast(number AS double)), try_cast(number AS double), NULL)) AS cleaned_value
FROM cleaned
