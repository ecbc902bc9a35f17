-- uses: curate_claims, flag_claims
WITH per_claim AS (
    SELECT claimid, max(inscclaimamtreimbursed) AS amount, max(is_fraud) AS is_fraud
    FROM curate_claims WHERE claimid IS NOT NULL GROUP BY claimid
), flags AS (
    SELECT claimid, list(flag_type) AS types FROM flag_claims GROUP BY claimid
)
SELECT coalesce('DUPLICATE_CLAIM' IN types, false) AS is_duplicate,
       coalesce('ABNORMAL_AMOUNT' IN types, false) AS is_abnormal,
       coalesce('HIGH_FREQ_PROVIDER' IN types, false) AS is_high_frequency,
       count(*) AS claims, sum(amount) AS total_amount,
       count(*) FILTER (is_fraud = 1) AS confirmed_claims
FROM per_claim LEFT JOIN flags USING (claimid)
GROUP BY ALL
