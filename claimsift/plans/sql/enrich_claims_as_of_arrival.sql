-- uses: claims, patient_states
SELECT claimid, claim_type, c.beneid, c.received_at, p.received_at AS record_received_at,
       floor((claimstartdt - dob) / 365.25)::INT AS patient_age, chronic_condition_count,
       CASE WHEN p.beneid IS NOT NULL THEN dod IS NOT NULL END AS is_deceased
FROM claims c
ASOF LEFT JOIN patient_states p ON c.beneid = p.beneid AND c.received_at >= p.received_at
