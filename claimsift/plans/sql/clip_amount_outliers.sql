-- uses: claims
WITH RECURSIVE passes AS (
    SELECT claim_type, 1 AS round_no, list(amount) AS amounts, avg(amount) AS mean_amt,
           stddev_samp(amount) AS std_amt
    FROM claims GROUP BY claim_type
    UNION ALL
    SELECT claim_type, round_no + 1, kept, list_avg(kept), list_stddev_samp(kept)
    FROM (SELECT *, list_filter(amounts, lambda a: abs(a - mean_amt) <= 3 * std_amt) AS kept
          FROM passes WHERE std_amt > 0)
    WHERE len(kept) < len(amounts)
)
SELECT claim_type, round_no, len(amounts) AS claim_rows, mean_amt, std_amt,
       coalesce(len(amounts) - lead(len(amounts)) OVER (PARTITION BY claim_type ORDER BY round_no),
                0) AS removed_rows
FROM passes
