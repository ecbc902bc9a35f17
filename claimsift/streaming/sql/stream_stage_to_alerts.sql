-- Without processed_at, which is the time of the run.
-- uses: staged_alerts
SELECT * EXCLUDE (loaded_at) FROM staged_alerts
