-- uses: claims
SELECT claimid, claim_type, provider, received_at, amount, count(*) OVER eve AS baseline_claims,
       abs(amount - avg(amount) OVER eve) / stddev_samp(amount) OVER eve AS z_score
FROM claims
WINDOW eve AS (PARTITION BY claim_type ORDER BY received_at::DATE
               RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)
QUALIFY min(amount) OVER eve < max(amount) OVER eve AND z_score > 3
