-- uses: claims
SELECT beneid, claimstartdt, amount, list(DISTINCT provider ORDER BY provider) AS providers,
       count(DISTINCT provider) AS provider_count, count(*) AS claim_rows
FROM claims
WHERE provider IS NOT NULL AND beneid IS NOT NULL AND claimstartdt IS NOT NULL
GROUP BY ALL
HAVING provider_count > 1
