-- uses: staged_alerts
WITH cases AS (
    SELECT provider, claimid, max(fraud_score) AS fraud_score,
           max(coalesce(inscclaimamtreimbursed, 0)) AS amount,
           list_sort(list_distinct(list(flag_type))) AS flag_types
    FROM staged_alerts WHERE provider IS NOT NULL AND claimid IS NOT NULL GROUP BY ALL
)
SELECT provider,
       (row_number() OVER (PARTITION BY provider
                           ORDER BY fraud_score DESC, amount DESC, claimid))::INT AS case_rank,
       claimid, fraud_score, amount, flag_types
FROM cases
QUALIFY case_rank <= 5
