-- uses: staged_alerts
WITH marked AS (
    SELECT *, loaded_at >= lag(loaded_at) OVER (PARTITION BY provider ORDER BY loaded_at)
                           + INTERVAL 168 HOURS AS opens
    FROM staged_alerts WHERE provider IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY provider ORDER BY loaded_at) AS case_no
    FROM marked
)
SELECT provider, min(loaded_at) AS opened_at, max(loaded_at) AS last_alert_at,
       count(*) AS alert_rows, max(fraud_score) AS max_fraud_score
FROM numbered
GROUP BY provider, case_no
