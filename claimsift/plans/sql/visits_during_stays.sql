-- uses: claims
SELECT beneid, v.claimid AS visit_claimid, v.provider AS visit_provider,
       v.claimstartdt AS visit_date, v.amount AS visit_amount,
       s.claimid AS stay_claimid, s.provider AS stay_provider, s.admissiondt, s.dischargedt
FROM claims v JOIN claims s USING (beneid)
WHERE v.claim_type = 'OUTPATIENT' AND s.claim_type = 'INPATIENT'
  AND v.claimstartdt > s.admissiondt AND v.claimstartdt < s.dischargedt
