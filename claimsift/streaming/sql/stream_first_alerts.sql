-- uses: staged_alerts
SELECT claimid, flag_type, provider, risk_score, fraud_score, loaded_at
FROM staged_alerts
WHERE claimid IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY claimid, flag_type
    ORDER BY loaded_at, fraud_score DESC, risk_score DESC NULLS LAST, provider DESC NULLS LAST
)
