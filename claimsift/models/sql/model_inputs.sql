-- Curated claims with their six features as a list, 0 for null.
-- uses: enriched_claims
SELECT *,
       list_transform([inscclaimamtreimbursed, deductibleamtpaid, claim_duration_days, los_days,
                       patient_age, chronic_condition_count], lambda x: coalesce(x, 0)) AS features
FROM enriched_claims
