-- The scored flags of both runs that belong in the stage table.
-- uses: scored_by_run
SELECT * EXCLUDE (features, claim_year, claim_month)
FROM scored_by_run
WHERE fraud_score > 0.5 AND risk_score > 0.5 AND claimid IS NOT NULL AND provider IS NOT NULL
