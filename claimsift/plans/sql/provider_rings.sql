-- uses: claims, provider_links, provider_verdicts
WITH RECURSIVE reachable AS (
    SELECT DISTINCT provider, provider AS member FROM claims WHERE provider IS NOT NULL
    UNION
    SELECT r.provider, neighbour FROM reachable r JOIN provider_links l ON l.provider = r.member
)
SELECT r.provider, min(member) AS ring_id, count(*) AS ring_size,
       count(*) FILTER (is_fraud = 1) AS fraudulent_members
FROM reachable r LEFT JOIN provider_verdicts v ON v.provider = r.member
GROUP BY r.provider
