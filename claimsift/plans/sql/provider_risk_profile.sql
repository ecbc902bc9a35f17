-- uses: curate_claims, score_flagged_claims
WITH volumes AS (
    SELECT provider, count(*) AS claim_rows, count(DISTINCT beneid) AS unique_patients,
           sum(inscclaimamtreimbursed) AS total_amount, max(is_fraud) AS is_fraud
    FROM curate_claims WHERE provider IS NOT NULL GROUP BY provider
)
SELECT volumes.*,
       count(*) FILTER (flag_type = 'DUPLICATE_CLAIM') AS duplicate_flags,
       count(*) FILTER (flag_type = 'ABNORMAL_AMOUNT') AS abnormal_flags,
       count(*) FILTER (flag_type = 'HIGH_FREQ_PROVIDER') AS high_frequency_flags,
       count(DISTINCT claimid) FILTER (fraud_score > 0.5 AND risk_score > 0.5) AS alerted_claims,
       max(fraud_score) AS max_fraud_score
FROM volumes LEFT JOIN score_flagged_claims USING (provider)
GROUP BY ALL
