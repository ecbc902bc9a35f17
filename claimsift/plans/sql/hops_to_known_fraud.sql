-- uses: claims, provider_links, provider_verdicts
WITH RECURSIVE reached(provider, hops, nearest_fraudulent) USING KEY (provider) AS (
    SELECT provider, 0, provider FROM provider_verdicts WHERE is_fraud = 1
    UNION ALL
    SELECT neighbour, min(hops) + 1, min(nearest_fraudulent)
    FROM reached JOIN provider_links USING (provider)
    WHERE neighbour NOT IN (SELECT provider FROM recurring.reached)
    GROUP BY neighbour
)
SELECT provider, hops, nearest_fraudulent
FROM (SELECT DISTINCT provider FROM claims WHERE provider IS NOT NULL)
LEFT JOIN reached USING (provider)
