-- uses: claims
WITH lags AS (
    SELECT claim_type, date_trunc('month', claimstartdt)::DATE AS service_month,
           date_diff('month', claimstartdt, received_at::DATE)::INT AS lag_months,
           count(*) AS claim_rows, sum(amount) AS total_amount
    FROM claims WHERE claimstartdt IS NOT NULL GROUP BY ALL
)
SELECT *, sum(claim_rows) OVER (PARTITION BY claim_type, service_month ORDER BY lag_months)
          / sum(claim_rows) OVER (PARTITION BY claim_type, service_month) AS complete_share
FROM lags
