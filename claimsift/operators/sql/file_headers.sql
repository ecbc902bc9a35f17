-- Each file's standardised column names, and whether two of them coincide.
-- uses: file_lines
WITH cleaned AS (
    SELECT file_id, file_path, feed, csv_text = '' AS is_empty,
           list_transform(coalesce(fields, []),
                          lambda f: lower(regexp_replace(f, '^\s+|\s+$', '', 'g'))) AS given
    FROM claim_files LEFT JOIN (SELECT * FROM file_lines WHERE line_no = 1) USING (file_id)
)
SELECT *,
       list_transform(given, lambda name: CASE name
           WHEN 'clmfromdt' THEN 'claimstartdt'
           WHEN 'clmthrudt' THEN 'claimenddt'
           WHEN 'clmadmitdt' THEN 'admissiondt'
           WHEN 'clmdischargedt' THEN 'dischargedt'
           WHEN 'inpatientclaimamrtreimbursed' THEN 'inscclaimamtreimbursed'
           WHEN 'insuranceclaimamtreimbursed' THEN 'inscclaimamtreimbursed'
           ELSE name END) AS names,
       list_unique(names) < len(names) AS clashes
FROM cleaned
