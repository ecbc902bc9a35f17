-- Without flagged_at, which is the time of the run.
-- uses: flags_by_run
SELECT * EXCLUDE (run_no) FROM flags_by_run WHERE run_no = 2
