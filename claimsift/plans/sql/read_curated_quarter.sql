-- uses: curate_claims
SELECT provider, claim_month, count(*) AS claim_rows, count(DISTINCT beneid) AS unique_patients,
       sum(inscclaimamtreimbursed) AS total_amount, avg(los_days) AS avg_los_days
FROM curate_claims
WHERE claim_type = 'INPATIENT' AND claim_year = 2024 AND claim_month BETWEEN 4 AND 6
GROUP BY ALL
