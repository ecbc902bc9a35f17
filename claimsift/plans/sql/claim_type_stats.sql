-- uses: claims
SELECT claim_type, count(*) AS claim_rows, avg(amount) AS mean_amt, stddev_samp(amount) AS std_amt
FROM claims
GROUP BY claim_type
