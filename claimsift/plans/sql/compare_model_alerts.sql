-- uses: scored_by_run, model_scores
SELECT claimid, flag_type, provider, s.fraud_score AS current_score,
       m.fraud_score AS candidate_score, if(m.fraud_score > 0.5, 'RAISED', 'DROPPED') AS change_type
FROM scored_by_run s JOIN model_scores m USING (features)
WHERE run_no = 2 AND model_name = (SELECT max(model_name) FROM model_trees)
  AND risk_score > 0.5 AND claimid IS NOT NULL AND provider IS NOT NULL
  AND (s.fraud_score > 0.5) <> (m.fraud_score > 0.5)
