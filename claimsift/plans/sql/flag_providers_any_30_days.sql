-- uses: claims
WITH counted AS (SELECT * FROM claims WHERE claimid IS NOT NULL)
SELECT d.provider, last_day, count(*) AS claims_in_window, count(DISTINCT beneid) AS unique_patients
FROM (SELECT DISTINCT provider, claimstartdt AS last_day FROM counted) d
JOIN counted c ON c.provider = d.provider AND claimstartdt BETWEEN last_day - 29 AND last_day
GROUP BY ALL
HAVING count(*) > 50
