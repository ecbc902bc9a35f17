-- The flags of both runs, scored by the model in use.
-- uses: flags_by_run, model_scores
WITH filled AS (
    SELECT * REPLACE (coalesce(deductibleamtpaid, 0) AS deductibleamtpaid,
                      coalesce(claim_duration_days, 0) AS claim_duration_days,
                      coalesce(los_days, 0) AS los_days,
                      coalesce(patient_age, 0) AS patient_age,
                      coalesce(chronic_condition_count, 0) AS chronic_condition_count)
    FROM flags_by_run
)
SELECT filled.*, fraud_score, features
FROM filled
JOIN model_scores ON features = [inscclaimamtreimbursed, deductibleamtpaid, claim_duration_days,
                                 los_days, patient_age, chronic_condition_count]
WHERE in_use
