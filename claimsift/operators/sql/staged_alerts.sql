-- The staged rows whose score makes them alerts.
SELECT * FROM fraud_alerts_stage WHERE fraud_score > 0.5
