-- The pairs of providers that share a physician, in both directions.
-- uses: claims
WITH signatures AS (
    SELECT provider, attendingphysician AS physician FROM claims
    UNION
    SELECT provider, operatingphysician FROM claims
)
SELECT DISTINCT a.provider, b.provider AS neighbour
FROM signatures a JOIN signatures b ON a.physician = b.physician AND a.provider <> b.provider
