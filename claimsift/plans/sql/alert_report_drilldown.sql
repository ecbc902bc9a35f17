-- uses: staged_alerts
WITH dated AS (
    SELECT *, year(claimstartdt)::INT AS claim_year, month(claimstartdt)::INT AS claim_month
    FROM staged_alerts
)
SELECT CASE grouping(flag_type, claim_year, claim_month)
           WHEN 0 THEN 'month' WHEN 1 THEN 'year' WHEN 3 THEN 'rule' ELSE 'total'
       END AS report_level,
       flag_type, claim_year, claim_month, count(*) AS flagged_count,
       avg(fraud_score) AS avg_fraud_score,
       sum(coalesce(inscclaimamtreimbursed, 0)) AS total_amount,
       count(DISTINCT provider) AS unique_providers,
       count(*) FILTER (is_fraud = 1) AS confirmed_fraud_count
FROM dated
GROUP BY ROLLUP (flag_type, claim_year, claim_month)
HAVING count(*) > 0
