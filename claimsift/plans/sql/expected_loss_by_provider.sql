-- uses: loadable_flags, calibrate_fraud_scores
WITH alerted AS (
    SELECT provider, greatest(max(inscclaimamtreimbursed), 0) AS amount,
           coalesce(max(calibrated_score),
                    (SELECT min(calibrated_score) FROM calibrate_fraud_scores)) AS probability
    FROM loadable_flags
    ASOF LEFT JOIN calibrate_fraud_scores ON floor(fraud_score * 1000) >= score_bin
    WHERE run_no = 2
    GROUP BY provider, claimid
)
SELECT provider, count(*) AS alerted_claims, sum(amount) AS alerted_amount,
       sum(amount * probability) AS expected_loss
FROM alerted
GROUP BY provider
