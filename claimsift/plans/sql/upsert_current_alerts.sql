SELECT claimid, flag_type, provider, risk_score, fraud_score, scored_at, loaded_at,
       min(loaded_at) OVER (PARTITION BY claimid, flag_type) AS first_loaded_at,
       coalesce(fraud_score > 0.5, false) AS is_open
FROM fraud_alerts_stage
WHERE claimid IS NOT NULL AND flag_type IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY claimid, flag_type
    ORDER BY scored_at DESC NULLS LAST, loaded_at DESC, fraud_score DESC NULLS LAST,
             risk_score DESC NULLS LAST, provider DESC NULLS LAST
)
