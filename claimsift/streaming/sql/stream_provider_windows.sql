-- uses: rule_evidence
SELECT provider, window_start, count(*) AS claims_in_window,
       list(received_at ORDER BY received_at)[51] AS crossed_at
FROM rule_evidence
WHERE claimid IS NOT NULL AND provider IS NOT NULL AND received_at::DATE - window_start < 120
GROUP BY ALL
HAVING count(*) > 50
