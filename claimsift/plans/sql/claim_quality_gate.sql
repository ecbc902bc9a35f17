-- uses: curate_claims
WITH counts AS (
    SELECT count(*) AS total_rows,
           count(*) FILTER (claimid IS NULL) AS null_claim_id_pct,
           count(*) FILTER (provider IS NULL) AS null_provider_pct,
           count(*) FILTER (inscclaimamtreimbursed < 0) AS negative_amount_pct
    FROM curate_claims
)
SELECT check_name, bad_rows, total_rows, bad_rows / nullif(total_rows, 0) AS bad_share,
       total_rows > 0 AND bad_rows * 50 <= total_rows AS passed
FROM (UNPIVOT counts ON COLUMNS('_pct$') INTO NAME check_name VALUE bad_rows)
