-- uses: rule_evidence
SELECT claimid, claim_type, provider, amount, mean_amt, std_amt, z_score,
       round(z_score / 10, 2) AS risk_score
FROM rule_evidence
WHERE z_score > 3
