-- uses: curate_claims
SELECT * FROM curate_claims
