-- uses: claims
WITH centred AS (
    SELECT claimid, provider, claim_type, amount,
           median(amount) OVER (PARTITION BY provider, claim_type) AS median_amt
    FROM claims WHERE provider IS NOT NULL
), spread AS (
    SELECT *, median(abs(amount - median_amt)) OVER (PARTITION BY provider, claim_type) AS mad_amt
    FROM centred
)
SELECT *, 0.6745 * abs(amount - median_amt) / mad_amt AS robust_z
FROM spread
WHERE mad_amt > 0 AND robust_z > 3.5
