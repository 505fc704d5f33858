requests AS (
    SELECT DISTINCT request_id,
           -- DuckDB also accepts trailing commas, NaN and Infinity, which JSON does not.
           if(json_valid(payload) AND regexp_matches(payload, '^\s*\{') AND NOT regexp_matches(
                  regexp_replace(payload, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf'),
              payload, '{}') AS document
    FROM score_requests
),
members AS (
    SELECT request_id, member.key AS raw_name, member.type <> 'NULL' AS supplied,
           member.value ->> '$' AS text,
           CASE WHEN member.type = 'NULL' THEN 0
                WHEN member.type = 'BOOLEAN' THEN (text = 'true')::int
                WHEN regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                     AND isfinite(try_cast(text AS double)) THEN try_cast(text AS double) END AS number
    FROM requests, LATERAL json_each(document) AS member
    QUALIFY row_number() OVER (PARTITION BY request_id, member.key ORDER BY member.id DESC) = 1
),
request_checks AS (
    SELECT request_id,
           CASE WHEN count(raw_name) = 0 THEN 'no_data'
                WHEN count(position) FILTER (number IS NULL) > 0 THEN 'bad_value' END AS fault,
           count(position) FILTER (supplied) AS n_supplied, count(raw_name) - count(position) AS n_ignored
    FROM requests LEFT JOIN members USING (request_id) LEFT JOIN features USING (raw_name)
    GROUP BY ALL
),
scored_rows AS (SELECT request_id AS row_id FROM request_checks WHERE fault IS NULL),
cells AS (
    SELECT request_id AS row_id, feature_name, number AS cell FROM members JOIN features USING (raw_name)
)
