-- Byte-pair encoding of the words in `letters`. A row is one token, at a position of its word, with the token
-- that follows it. Each step contracts every word's leftmost pair of the lowest rank; the rank is also the id of
-- the merged token. A word without a pair in `merges` is settled and leaves the recursion.
WITH RECURSIVE tokens(word, place, token, successor, settled) AS (
    SELECT word, place, token, successor, false FROM letters
    UNION ALL (
        WITH lowest AS (
            SELECT word, min((rank::BIGINT << 32) + place) AS rank_and_place
            FROM tokens JOIN merges USING (token, successor)
            WHERE NOT settled
            GROUP BY word
        ),
        chosen AS (
            SELECT word, (rank_and_place >> 32)::INTEGER AS merged, (rank_and_place & 4294967295)::INTEGER AS site
            FROM lowest
        )
        -- The pair's left row goes, and its right row becomes the merged token.
        SELECT
            word,
            CASE WHEN place > site THEN place - 1 ELSE place END,
            CASE WHEN place = site + 1 THEN merged ELSE token END,
            CASE WHEN place = site - 1 THEN merged ELSE successor END,
            site IS NULL
        FROM tokens LEFT JOIN chosen USING (word)
        WHERE NOT settled AND place IS DISTINCT FROM site
    )
)
SELECT word, token FROM tokens WHERE settled ORDER BY word, place
