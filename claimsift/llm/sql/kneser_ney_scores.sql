-- uses: folded_words
-- The counts and the score by word frequencies; the model's own score is not stated.
WITH tokens AS (
    SELECT doc_id, unnest(list_append(words, ' end')) AS token,
           xor(list_reduce(
               [ascii(digit)::BIGINT FOR digit IN string_split(doc_id::VARCHAR, '')],
               lambda crc, byte: list_reduce(
                   range(8), lambda c, _: xor(c >> 1, (c & 1) * 3988292384), xor(crc, byte)),
               4294967295), 4294967295) % 7 = 2 AS held_out
    FROM folded_words
), counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(c), 0)::BIGINT AS train_tokens, count(*) AS v FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, train_tokens,
       sum(log10((coalesce(c, 0) + 1) / (train_tokens + v + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY ALL
