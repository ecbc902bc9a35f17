-- uses: claims, patient_records
SELECT claimid, claim_type, beneid, provider, claimstartdt, amount, death_date,
       (claimstartdt - death_date)::INT AS days_after_death
FROM claims
JOIN (SELECT beneid, min(dod) AS death_date FROM patient_records GROUP BY beneid) USING (beneid)
WHERE claimstartdt > death_date
