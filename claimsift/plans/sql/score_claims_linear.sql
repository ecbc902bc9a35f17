-- uses: model_inputs
SELECT claimid, provider, claim_type,
       (6 - list_count([inscclaimamtreimbursed, deductibleamtpaid, claim_duration_days, los_days,
                        patient_age, chronic_condition_count]))::INT AS imputed_features,
       1 / (1 + exp(2 - list_dot_product(features, [0.01, 0.02, 0.01, 0.03, 0.005, 0.1]::DOUBLE[])))
           AS fraud_score
FROM model_inputs
