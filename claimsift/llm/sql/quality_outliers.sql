-- The counts and the base rules; the distances rest on a fitted estimate.
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^ \t-\r]+') AS words,
           [line FOR line IN string_split(coalesce(text, ''), chr(10))
                 IF regexp_matches(line, '[^ \t-\r]')] AS lines,
           regexp_replace(coalesce(text, ''), '[ \t-\r]', '', 'g') AS letters
    FROM documents
), repeated AS (
    SELECT doc_id, place
    FROM (SELECT doc_id, words, unnest(range(1, len(words) - 1)) AS place FROM split)
    QUALIFY count(*) OVER (PARTITION BY doc_id, words[place], words[place + 1], words[place + 2]) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT word) AS n
    FROM (SELECT doc_id, unnest(range(place, place + 3)) AS word FROM repeated) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(letters) AS word_chars,
       len(regexp_extract_all(letters, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
