-- uses: claims
SELECT beneid, v.claimid AS visit_claimid, s.claimid AS stay_claimid, v.claimstartdt AS visit_date,
       greatest(v.received_at, s.received_at) AS matched_at
FROM claims v JOIN claims s USING (beneid)
WHERE v.claim_type = 'OUTPATIENT' AND s.claim_type = 'INPATIENT'
  AND v.claimstartdt > s.admissiondt AND v.claimstartdt < s.dischargedt
  AND v.received_at BETWEEN s.received_at - INTERVAL 90 DAYS AND s.received_at + INTERVAL 90 DAYS
