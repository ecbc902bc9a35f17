-- uses: curate_claims, flag_claims
WITH months AS (
    SELECT claim_year, claim_month, count(DISTINCT claimid) AS claims
    FROM curate_claims WHERE claimid IS NOT NULL AND claim_year IS NOT NULL GROUP BY ALL
), grid AS (
    SELECT *, unnest(['DUPLICATE_CLAIM', 'ABNORMAL_AMOUNT', 'HIGH_FREQ_PROVIDER']) AS flag_type
    FROM months
), rates AS (
    SELECT claim_year, claim_month, flag_type, claims, count(claimid) AS flagged_claims,
           count(claimid) / claims AS flag_rate
    FROM grid LEFT JOIN flag_claims USING (claim_year, claim_month, flag_type)
    GROUP BY claim_year, claim_month, flag_type, claims
)
SELECT r.*, p.flag_rate AS previous_rate
FROM rates r
LEFT JOIN rates p ON p.flag_type = r.flag_type
                 AND p.claim_year * 12 + p.claim_month + 1 = r.claim_year * 12 + r.claim_month
