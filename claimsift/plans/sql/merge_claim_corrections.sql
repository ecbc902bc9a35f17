-- uses: claims
SELECT claimid, claim_type, provider, beneid, claimstartdt, claimenddt, amount, received_at,
       min(received_at) OVER (PARTITION BY claimid) AS first_received_at,
       count(DISTINCT amount) OVER (PARTITION BY claimid) > 1 AS amount_changed
FROM claims
WHERE claimid IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY claimid
    ORDER BY received_at DESC, amount DESC, claimstartdt DESC NULLS LAST,
             claimenddt DESC NULLS LAST, provider DESC NULLS LAST, beneid DESC NULLS LAST,
             claim_type DESC
)
