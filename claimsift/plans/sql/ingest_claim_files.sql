-- uses: file_lines, file_headers
WITH cells AS (
    SELECT file_id, feed, line_no, unnest(names) AS name, nullif(unnest(fields), '') AS value
    FROM file_lines JOIN file_headers USING (file_id)
    WHERE line_no > 1 AND NOT clashes AND len(fields) = len(names)
), lines AS (
    SELECT file_id, feed, line_no, map(list(name), list(value)) AS texts,
           map(list(name), list(if(regexp_full_match(value, '-?\d+(\.\d+)?'), value, NULL)))
               AS numbers
    FROM cells
    GROUP BY ALL
)
SELECT file_id, feed,
       texts['claimid'] AS claimid, texts['beneid'] AS beneid, texts['provider'] AS provider,
       texts['claimstartdt'] AS claimstartdt, texts['claimenddt'] AS claimenddt,
       texts['admissiondt'] AS admissiondt, texts['dischargedt'] AS dischargedt,
       numbers['inscclaimamtreimbursed']::DOUBLE AS inscclaimamtreimbursed,
       numbers['deductibleamtpaid']::DOUBLE AS deductibleamtpaid,
       texts['attendingphysician'] AS attendingphysician,
       texts['operatingphysician'] AS operatingphysician,
       texts['clm_pass_bhnd_code_1'] AS clm_pass_bhnd_code_1
FROM lines
