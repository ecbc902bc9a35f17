-- uses: file_lines
WITH spelled AS (
    SELECT file_id, feed, received_at, unnest(fields) AS spelling
    FROM claim_files JOIN file_lines USING (file_id)
    WHERE line_no = 1
), named AS (
    SELECT *, lower(regexp_replace(spelling, '^\s+|\s+$', '', 'g')) AS column_name FROM spelled
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY file_id, column_name) AS uses,
           count(DISTINCT file_id) OVER (PARTITION BY feed) AS feed_files
    FROM named
)
SELECT feed, column_name, count(DISTINCT file_id) AS file_count,
       max(feed_files) - count(DISTINCT file_id) AS missing_files,
       count(DISTINCT spelling) AS spellings,
       count(DISTINCT file_id) FILTER (uses > 1) AS clashing_files,
       min(received_at) AS first_seen, max(received_at) AS last_seen
FROM counted
GROUP BY feed, column_name
