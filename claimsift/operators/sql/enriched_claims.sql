-- Curated claims, still with the time at which they were received.
-- uses: claims, patient_records, provider_labels
SELECT claimid, beneid, provider, claim_type, claimstartdt, claimenddt, admissiondt, dischargedt,
       amount AS inscclaimamtreimbursed,
       deductibleamtpaid, attendingphysician, operatingphysician, clm_pass_bhnd_code_1,
       (claimenddt - claimstartdt)::INT AS claim_duration_days,
       if(claim_type = 'INPATIENT', dischargedt - admissiondt, 0)::INT AS los_days,
       floor((claimstartdt - dob) / 365.25)::INT AS patient_age,
       chronic_condition_count, is_fraud,
       CASE WHEN p.beneid IS NOT NULL THEN dod IS NOT NULL END AS is_deceased,
       year(claimstartdt)::INT AS claim_year, month(claimstartdt)::INT AS claim_month,
       c.received_at
FROM claims c
LEFT JOIN patient_records p USING (beneid)
LEFT JOIN provider_labels USING (provider)
