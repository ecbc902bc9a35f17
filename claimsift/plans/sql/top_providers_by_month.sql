-- uses: staged_alerts
WITH counts AS (
    SELECT date_trunc('month', claimstartdt)::DATE AS service_month, provider,
           count(DISTINCT claimid) AS alerted_claims
    FROM staged_alerts
    WHERE provider IS NOT NULL AND claimid IS NOT NULL AND claimstartdt IS NOT NULL
    GROUP BY ALL
), ranked AS (
    SELECT service_month,
           (row_number() OVER (PARTITION BY service_month
                               ORDER BY alerted_claims DESC, provider))::INT AS month_rank,
           provider, alerted_claims,
           alerted_claims / sum(alerted_claims) OVER (PARTITION BY service_month) AS month_share
    FROM counts
)
SELECT r.*, p.month_rank AS previous_rank
FROM ranked r
LEFT JOIN ranked p
       ON p.provider = r.provider AND p.service_month = r.service_month - INTERVAL 1 MONTH
WHERE r.month_rank <= 10
