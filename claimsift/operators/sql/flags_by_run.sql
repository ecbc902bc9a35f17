-- The flags of a run at the start of 2025 (run_no 1) and of a run on all claims (run_no 2).
-- uses: enriched_claims
WITH seen AS (
    SELECT *, inscclaimamtreimbursed AS amount
    FROM enriched_claims, (VALUES (1), (2)) runs(run_no)
    WHERE run_no = 2 OR received_at < TIMESTAMP '2025-01-01'
), repeated AS (
    SELECT run_no, provider, beneid, amount, claimstartdt
    FROM seen GROUP BY ALL HAVING count(claimid) > 1
), baselines AS (
    SELECT run_no, claim_type, avg(amount) AS mean_amt, stddev_samp(amount) AS std_amt
    FROM seen GROUP BY ALL HAVING min(amount) < max(amount)
), busy AS (
    SELECT run_no, provider, floor((claimstartdt - DATE '1970-01-01') / 30) AS window_no
    FROM seen WHERE claimstartdt IS NOT NULL GROUP BY ALL HAVING count(claimid) > 50
), candidates AS (
    SELECT seen.*, 'DUPLICATE_CLAIM' AS flag_type, 0.7::DOUBLE AS risk_score,
           'Same provider/patient/amount/date submitted multiple times' AS flag_description
    FROM seen SEMI JOIN repeated USING (run_no, provider, beneid, amount, claimstartdt)
    UNION ALL
    SELECT seen.*, 'ABNORMAL_AMOUNT', round(abs(amount - mean_amt) / std_amt / 10, 2),
           'Claim amount is 3+ standard deviations from mean for claim type'
    FROM seen JOIN baselines USING (run_no, claim_type)
    WHERE abs(amount - mean_amt) / std_amt > 3
    UNION ALL
    SELECT seen.*, 'HIGH_FREQ_PROVIDER', 0.8, 'Provider submitted 50+ claims in a 30-day window'
    FROM seen SEMI JOIN busy USING (run_no, provider)
)
SELECT DISTINCT ON (run_no, claimid, flag_type)
       run_no, claimid, beneid, provider, claim_type, claimstartdt, claimenddt,
       inscclaimamtreimbursed, deductibleamtpaid, attendingphysician, operatingphysician,
       patient_age, chronic_condition_count, claim_duration_days, los_days, is_fraud,
       flag_type, flag_description, risk_score, claim_year, claim_month
FROM candidates
ORDER BY ALL NULLS FIRST
