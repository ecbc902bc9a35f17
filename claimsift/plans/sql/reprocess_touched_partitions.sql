-- uses: enriched_claims
SELECT claim_year, claim_month, claim_type,
       count(*) FILTER (received_at < TIMESTAMP '2025-01-01') AS rows_before,
       count(*) AS rows_after, sum(inscclaimamtreimbursed) AS total_amount,
       bool_or(received_at >= TIMESTAMP '2025-01-01') AS rewritten
FROM enriched_claims
GROUP BY ALL
