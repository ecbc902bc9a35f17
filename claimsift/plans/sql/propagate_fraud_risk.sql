-- uses: patient_links, provider_verdicts
WITH RECURSIVE risks AS (
    SELECT 0 AS step, provider, coalesce(max(is_fraud), 0) AS start_risk,
           count(*) AS patient_count, coalesce(max(is_fraud), 0)::DOUBLE AS network_risk
    FROM patient_links LEFT JOIN provider_verdicts USING (provider)
    GROUP BY provider
    UNION ALL
    SELECT step + 1, provider, start_risk, patient_count,
           0.15 * start_risk + 0.85 * avg(patient_risk)
    FROM (SELECT *, avg(network_risk) OVER (PARTITION BY beneid) AS patient_risk
          FROM risks JOIN patient_links USING (provider) WHERE step < 10)
    GROUP BY step, provider, start_risk, patient_count
)
SELECT * EXCLUDE (step) FROM risks WHERE step = 10
