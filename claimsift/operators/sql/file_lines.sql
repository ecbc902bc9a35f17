-- Every non-empty line of every claim file, split into unquoted fields.
WITH lines AS (
    SELECT file_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT file_id, regexp_split_to_array(csv_text, '\r?\n') AS parts FROM claim_files)
)
SELECT file_id, line_no,
       list_transform(regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
                      lambda f: if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f)) AS fields
FROM lines
WHERE line <> ''
