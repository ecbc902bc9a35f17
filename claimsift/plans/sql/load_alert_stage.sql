-- Without the three times, which for the appended rows are those of the run.
-- uses: loadable_flags
SELECT * EXCLUDE (flagged_at, scored_at, loaded_at) FROM fraud_alerts_stage
UNION ALL BY NAME
SELECT * EXCLUDE (run_no) FROM loadable_flags WHERE run_no = 2
