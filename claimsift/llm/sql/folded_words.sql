-- The words of each document, with A-Z lowered.
SELECT doc_id,
       regexp_extract_all(
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
           '[^ \t-\r]+') AS words
FROM documents
