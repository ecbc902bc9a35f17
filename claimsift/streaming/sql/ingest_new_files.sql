-- uses: file_lines, file_headers
SELECT file_id, file_path,
       CASE WHEN is_empty THEN 'EMPTY' WHEN clashes THEN 'BAD_HEADER' ELSE 'LOADED' END AS status,
       count(fields) FILTER (NOT clashes AND len(fields) = len(names)) AS loaded_rows,
       count(fields) FILTER (clashes OR len(fields) <> len(names)) AS rejected_rows
FROM file_headers LEFT JOIN (SELECT * FROM file_lines WHERE line_no > 1) USING (file_id)
GROUP BY ALL
