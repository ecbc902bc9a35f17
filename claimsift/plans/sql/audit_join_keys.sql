-- uses: claims
WITH used AS (
    SELECT 'raw_beneficiary' AS lookup_table, beneid AS key_value, count(*) AS claim_rows
    FROM claims GROUP BY ALL
    UNION ALL
    SELECT 'raw_labels', provider, count(*) FROM claims GROUP BY ALL
), listed AS (
    SELECT 'raw_beneficiary' AS lookup_table, beneid AS key_value,
           count(*) AS matches, count(DISTINCT content) AS variants
    FROM (SELECT * EXCLUDE (received_at) FROM raw_beneficiary) content GROUP BY ALL
    UNION ALL
    SELECT 'raw_labels', provider, count(*), count(DISTINCT content)
    FROM raw_labels content GROUP BY ALL
)
SELECT lookup_table, key_value,
       CASE WHEN matches IS NULL THEN 'MISSING' WHEN variants > 1 THEN 'CONFLICTING'
            ELSE 'REPEATED' END AS problem,
       coalesce(matches, 0) AS lookup_rows, claim_rows,
       coalesce(claim_rows * (matches - 1), 0) AS extra_rows
FROM used LEFT JOIN listed USING (lookup_table, key_value)
WHERE key_value IS NOT NULL AND matches IS DISTINCT FROM 1
