-- uses: flag_claims
SELECT flag_type, count(claimid) AS flagged_count, round(avg(risk_score), 3) AS avg_risk_score,
       round(avg(inscclaimamtreimbursed), 2) AS avg_claim_amt,
       count(DISTINCT provider) AS unique_providers
FROM flag_claims
GROUP BY flag_type
