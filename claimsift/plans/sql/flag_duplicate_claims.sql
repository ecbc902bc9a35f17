-- uses: rule_evidence
SELECT claimid, claim_type, provider, beneid, amount, claimstartdt, occurrence_count,
       0.7::DOUBLE AS risk_score
FROM rule_evidence
WHERE occurrence_count > 1
