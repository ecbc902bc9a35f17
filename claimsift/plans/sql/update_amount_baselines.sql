-- uses: claims
SELECT DISTINCT claim_type, received_at::DATE AS delivery_date,
       count(*) OVER (PARTITION BY claim_type, received_at::DATE) AS new_claims,
       count(*) OVER so_far AS total_claims,
       avg(amount) OVER so_far AS mean_amt,
       stddev_samp(amount) OVER so_far AS std_amt
FROM claims
WINDOW so_far AS (PARTITION BY claim_type ORDER BY received_at::DATE)
