-- uses: loadable_flags
SELECT claimid, flag_type, provider, inscclaimamtreimbursed, risk_score, fraud_score,
       run_no AS load_no
FROM loadable_flags
QUALIFY run_no = min(run_no) OVER (PARTITION BY claimid, flag_type)
