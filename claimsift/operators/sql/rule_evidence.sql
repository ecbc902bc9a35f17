-- Every claim with what the three rules measure about it.
-- uses: claims
WITH placed AS (
    SELECT *,
           DATE '1970-01-01' + 30 * floor((claimstartdt - DATE '1970-01-01') / 30)::INT
               AS window_start
    FROM claims
), counted AS (
    SELECT *,
           CASE WHEN provider IS NOT NULL AND beneid IS NOT NULL AND claimstartdt IS NOT NULL
                THEN count(claimid) OVER (PARTITION BY provider, beneid, amount, claimstartdt)
           END AS occurrence_count,
           CASE WHEN provider IS NOT NULL AND claimstartdt IS NOT NULL
                THEN count(claimid) OVER (PARTITION BY provider, window_start)
           END AS claims_in_window
    FROM placed
), baselines AS (
    SELECT claim_type, avg(amount) AS mean_amt, stddev_samp(amount) AS std_amt
    FROM claims
    GROUP BY claim_type
    HAVING min(amount) < max(amount)
)
SELECT *, abs(amount - mean_amt) / std_amt AS z_score,
       max(claims_in_window) OVER (PARTITION BY provider) AS peak_claims
FROM counted LEFT JOIN baselines USING (claim_type)
