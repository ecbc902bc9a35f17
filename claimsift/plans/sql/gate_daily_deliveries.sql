-- uses: claims
SELECT received_at::DATE AS delivery_date, count(*) AS total_rows,
       count(*) FILTER (claimid IS NULL) AS null_claimids,
       count(*) FILTER (provider IS NULL) AS null_providers,
       count(*) FILTER (amount < 0) AS negative_amounts,
       greatest(null_claimids, null_providers, negative_amounts) * 50 <= total_rows AS passed
FROM claims
GROUP BY delivery_date
