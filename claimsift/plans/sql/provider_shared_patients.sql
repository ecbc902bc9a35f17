-- uses: patient_links
WITH sized AS (SELECT *, count(*) OVER (PARTITION BY provider) AS patients FROM patient_links)
SELECT a.provider AS provider_a, b.provider AS provider_b, count(*) AS shared_patients,
       a.patients AS patients_a, b.patients AS patients_b,
       count(*) / (a.patients + b.patients - count(*)) AS jaccard
FROM sized a JOIN sized b ON a.beneid = b.beneid AND a.provider < b.provider
GROUP BY a.provider, b.provider, a.patients, b.patients
HAVING count(*) >= 5
