-- uses: audit_join_keys
WITH known AS (
    SELECT 'raw_beneficiary' AS lookup_table, beneid AS spelling FROM raw_beneficiary
    UNION
    SELECT 'raw_labels', provider FROM raw_labels
)
SELECT lookup_table, key_value, min(spelling) AS suggested_value, claim_rows
FROM audit_join_keys JOIN known USING (lookup_table)
WHERE problem = 'MISSING'
  AND upper(regexp_replace(key_value, '^\s+|\s+$', '', 'g'))
    = upper(regexp_replace(spelling, '^\s+|\s+$', '', 'g'))
GROUP BY ALL
HAVING count(*) = 1
