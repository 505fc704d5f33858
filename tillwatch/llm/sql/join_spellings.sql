-- The bytes of each document in `ids`: the spellings of its tokens, joined in order.
SELECT document, count(*) AS n_tokens, unhex(string_agg(spelling, '' ORDER BY place)) AS decoded
FROM ids JOIN spellings USING (token)
GROUP BY document
