-- uses: rule_evidence
SELECT provider, window_start, window_start + 30 AS window_end, count(claimid) AS claims_in_window,
       count(DISTINCT beneid) AS unique_patients, avg(amount) AS avg_claim_amt
FROM rule_evidence
WHERE window_start IS NOT NULL
GROUP BY ALL
