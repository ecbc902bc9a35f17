WITH judged AS (
    SELECT *, coalesce(fraud_score > 0.5 AND risk_score > 0.5, false)
              AND claimid IS NOT NULL AND provider IS NOT NULL AS is_valid
    FROM fraud_alerts_stage
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY is_valid, claimid, flag_type ORDER BY loaded_at) AS n
    FROM judged
)
SELECT loaded_at::DATE AS load_date, count(*) AS stage_rows,
       count(*) FILTER (NOT is_valid) AS invalid_rows,
       count(*) FILTER (is_valid AND n = 1) AS new_alerts,
       count(*) FILTER (is_valid AND n > 1) AS repeated_rows,
       floor(max(epoch_us(loaded_at) - epoch_us(flagged_at)) / 1e6)::BIGINT AS max_delay_seconds
FROM numbered
GROUP BY ALL
