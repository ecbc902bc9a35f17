-- Both claim feeds, typed.
WITH lines AS (
    SELECT *, 'INPATIENT' AS claim_type FROM raw_inpatient
    UNION ALL BY NAME
    SELECT *, 'OUTPATIENT' AS claim_type FROM raw_outpatient
)
SELECT claimid, beneid, provider, claim_type,
       CASE WHEN regexp_full_match(COLUMNS('dt$'), '\d{4}-\d\d-\d\d') AND COLUMNS('dt$') > '0001'
            THEN try_cast(COLUMNS('dt$') AS DATE) END,
       coalesce(inscclaimamtreimbursed, 0) AS amount,
       deductibleamtpaid, attendingphysician, operatingphysician, clm_pass_bhnd_code_1, received_at
FROM lines
