-- Byte-pair encoding of very long words, for which one contraction per step would take quadratic time. In a
-- trained vocabulary a merge never creates a pair of a lower rank, so the leftmost pair of the lowest rank is
-- always followed by its repeats, from left to right. Here one step takes them all. Rows keep their positions
-- and name that of the next one.
WITH RECURSIVE tokens(word, place, next_place, token, successor, settled) AS (
    SELECT word, place, place + 1, token, successor, false FROM letters
    UNION ALL (
        WITH pairs AS MATERIALIZED (
            SELECT word, place, next_place, rank FROM tokens JOIN merges USING (token, successor) WHERE NOT settled
        ),
        lowest AS MATERIALIZED (SELECT word, min(rank) AS rank FROM pairs GROUP BY word),
        repeats AS (
            SELECT
                word,
                place,
                next_place,
                row_number() OVER in_order AS nth,
                lag(next_place) OVER in_order IS DISTINCT FROM place AS starts_run
            FROM pairs JOIN lowest USING (word, rank)
            WINDOW in_order AS (PARTITION BY word ORDER BY place)
        ),
        -- Of a run of overlapping repeats, as in "aaaa", every other one is contracted.
        sites AS MATERIALIZED (
            SELECT word, place, next_place FROM repeats
            QUALIFY (nth - max(CASE WHEN starts_run THEN nth END) OVER (PARTITION BY word ORDER BY place)) % 2 = 0
        )
        SELECT
            tokens.word,
            tokens.place,
            coalesce(ahead.next_place, tokens.next_place),
            CASE WHEN behind.place IS NULL THEN token ELSE rank END,
            CASE WHEN ahead.place IS NULL THEN successor ELSE rank END,
            rank IS NULL
        FROM tokens
        LEFT JOIN lowest ON lowest.word = tokens.word
        LEFT JOIN sites AS behind ON behind.word = tokens.word AND behind.next_place = tokens.place
        LEFT JOIN sites AS ahead ON ahead.word = tokens.word AND ahead.place = tokens.next_place
        ANTI JOIN sites AS own ON own.word = tokens.word AND own.place = tokens.place
        WHERE NOT settled
    )
)
SELECT word, token FROM tokens WHERE settled ORDER BY word, place
