-- uses: model_inputs, model_scores
SELECT claimid, beneid, provider, claim_type, claimstartdt, inscclaimamtreimbursed, fraud_score
FROM model_inputs JOIN model_scores USING (features)
WHERE in_use AND fraud_score > 0.7
