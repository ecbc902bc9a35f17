-- uses: curate_claims
WITH cells AS (
    SELECT claim_year, claim_month,
           unnest(['inscclaimamtreimbursed', 'deductibleamtpaid', 'claim_duration_days',
                   'los_days', 'patient_age', 'chronic_condition_count']) AS feature,
           unnest([inscclaimamtreimbursed, deductibleamtpaid, claim_duration_days,
                   los_days, patient_age, chronic_condition_count]) AS given
    FROM curate_claims WHERE claim_year IS NOT NULL
), counts AS (
    SELECT claim_year, claim_month, feature, coalesce(given, 0) AS value, count(*) AS own
    FROM cells GROUP BY ALL
), months AS (
    SELECT claim_year, claim_month, feature, count(*) AS claim_rows,
           count(*) - count(given) AS imputed_rows
    FROM cells GROUP BY ALL
), gaps AS (
    SELECT months.*, sum(coalesce(own, 0)) OVER rising / claim_rows
                     - sum(overall) OVER rising / sum(overall) OVER whole AS gap
    FROM months
    JOIN (SELECT feature, value, sum(own) AS overall FROM counts GROUP BY ALL) USING (feature)
    LEFT JOIN counts USING (claim_year, claim_month, feature, value)
    WINDOW whole AS (PARTITION BY claim_year, claim_month, feature),
           rising AS (whole ORDER BY value)
)
SELECT * EXCLUDE (gap), max(abs(gap)) AS ks_distance FROM gaps GROUP BY ALL
