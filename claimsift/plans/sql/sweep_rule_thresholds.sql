-- uses: rule_evidence, provider_verdicts
WITH settings AS (
    SELECT 'DUPLICATE_CLAIM' AS flag_type, unnest([1, 2, 3, 4]) AS threshold
    UNION ALL SELECT 'ABNORMAL_AMOUNT', unnest([2, 3, 4, 5])
    UNION ALL SELECT 'HIGH_FREQ_PROVIDER', unnest([25, 50, 100, 200])
)
SELECT flag_type, threshold, count(claim_type) AS flagged_rows,
       count(DISTINCT provider) AS flagged_providers,
       count(DISTINCT provider) FILTER (is_fraud = 1) AS fraudulent_providers
FROM settings
LEFT JOIN rule_evidence ON threshold < CASE flag_type WHEN 'DUPLICATE_CLAIM' THEN occurrence_count
                                                      WHEN 'ABNORMAL_AMOUNT' THEN z_score
                                                      ELSE peak_claims END
LEFT JOIN provider_verdicts USING (provider)
GROUP BY ALL
