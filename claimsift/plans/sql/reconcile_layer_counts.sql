-- uses: claims, curate_claims, flag_claims, score_flagged_claims, loadable_flags
WITH layered AS (
    SELECT 'raw' AS layer, claimid, amount FROM claims
    UNION ALL SELECT 'curated', claimid, inscclaimamtreimbursed FROM curate_claims
    UNION ALL SELECT 'flagged', claimid, inscclaimamtreimbursed FROM flag_claims
    UNION ALL SELECT 'scored', claimid, inscclaimamtreimbursed FROM score_flagged_claims
    UNION ALL
    SELECT unnest(['stage', 'alerts']), claimid, inscclaimamtreimbursed
    FROM loadable_flags WHERE run_no = 2
)
SELECT layer, count(amount) AS row_count, count(DISTINCT claimid) AS distinct_claims,
       coalesce(sum(amount), 0) AS total_amount
FROM unnest(['raw', 'curated', 'flagged', 'scored', 'stage', 'alerts']) layers(layer)
LEFT JOIN layered USING (layer)
GROUP BY layer
