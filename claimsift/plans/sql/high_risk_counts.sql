-- uses: score_flagged_claims
SELECT claim_year, claim_month, flag_type, count(*) AS scored_rows,
       count(*) FILTER (fraud_score > 0.7) AS high_risk_rows,
       sum(if(fraud_score > 0.7, inscclaimamtreimbursed, 0)) AS high_risk_amount
FROM score_flagged_claims
GROUP BY ALL
