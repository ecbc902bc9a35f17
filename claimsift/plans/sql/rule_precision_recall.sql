-- uses: flag_claims, provider_verdicts
WITH judged AS (
    SELECT rule, is_fraud = 1 AS fraud,
           EXISTS (SELECT 1 FROM flag_claims f
                   WHERE f.provider = v.provider AND rule IN (f.flag_type, 'ANY')) AS caught
    FROM unnest(['DUPLICATE_CLAIM', 'ABNORMAL_AMOUNT', 'HIGH_FREQ_PROVIDER', 'ANY']) rules(rule)
    LEFT JOIN provider_verdicts v ON true
)
SELECT rule AS flag_type,
       count(*) FILTER (caught AND fraud) AS true_positives,
       count(*) FILTER (caught AND NOT fraud) AS false_positives,
       count(*) FILTER (NOT caught AND fraud) AS false_negatives,
       count(*) FILTER (NOT caught AND NOT fraud) AS true_negatives,
       true_positives / nullif(true_positives + false_positives, 0) AS rule_precision,
       true_positives / nullif(true_positives + false_negatives, 0) AS rule_recall
FROM judged
GROUP BY rule
