-- uses: rule_evidence
SELECT claimid, provider, claimstartdt,
       count(DISTINCT window_start) FILTER (claims_in_window > 50) OVER (PARTITION BY provider)
           AS busy_windows,
       peak_claims, coalesce(claims_in_window > 50, false) AS in_busy_window,
       0.8::DOUBLE AS risk_score
FROM rule_evidence
WHERE peak_claims > 50
