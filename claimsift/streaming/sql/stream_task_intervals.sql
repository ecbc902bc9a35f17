SELECT time_bucket(INTERVAL 10 MINUTES, loaded_at) AS interval_start, count(*) AS stage_rows,
       count(*) FILTER (fraud_score > 0.5) AS alert_rows,
       count(*) FILTER (fraud_score > 0.7) AS high_risk_rows
FROM fraud_alerts_stage
GROUP BY ALL
