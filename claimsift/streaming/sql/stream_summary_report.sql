-- uses: staged_alerts
SELECT flag_type, count(*) AS flagged_count, avg(fraud_score) AS avg_fraud_score,
       avg(inscclaimamtreimbursed) AS avg_claim_amt, count(DISTINCT provider) AS unique_providers,
       count(*) FILTER (is_fraud = 1) AS confirmed_fraud_count
FROM staged_alerts
GROUP BY flag_type
