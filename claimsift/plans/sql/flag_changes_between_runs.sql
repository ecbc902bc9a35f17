-- uses: flags_by_run
WITH both_runs AS (
    SELECT claimid, flag_type,
           max(risk_score) FILTER (run_no = 1) AS old_risk_score,
           max(risk_score) FILTER (run_no = 2) AS new_risk_score
    FROM flags_by_run WHERE claimid IS NOT NULL GROUP BY ALL
)
SELECT claimid, flag_type,
       CASE WHEN old_risk_score IS NULL THEN 'ADDED' WHEN new_risk_score IS NULL THEN 'WITHDRAWN'
            ELSE 'RERATED' END AS change_type,
       old_risk_score, new_risk_score
FROM both_runs
WHERE old_risk_score IS DISTINCT FROM new_risk_score
