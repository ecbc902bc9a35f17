-- uses: scored_by_run, model_scores
SELECT claimid, flag_type, m.* EXCLUDE (model_name, features, in_use)
FROM scored_by_run s JOIN model_scores m ON m.features = s.features
WHERE run_no = 2 AND in_use AND s.fraud_score > 0.7
