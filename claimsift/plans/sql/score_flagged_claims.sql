-- Without flagged_at and scored_at, which are times of the run.
-- uses: scored_by_run
SELECT * EXCLUDE (run_no, features) FROM scored_by_run WHERE run_no = 2
