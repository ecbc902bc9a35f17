-- uses: loadable_flags
SELECT flag_type, count(*) AS flagged_count,
       round(avg(fraud_score), 3) AS avg_fraud_score,
       round(avg(inscclaimamtreimbursed), 2) AS avg_claim_amt,
       count(DISTINCT provider) AS unique_providers,
       count(*) FILTER (is_fraud = 1) AS confirmed_fraud_count,
       (rank() OVER (ORDER BY count(*) DESC))::INT AS report_rank
FROM loadable_flags
WHERE run_no = 2
GROUP BY flag_type
