-- uses: claims
WITH billed AS (
    SELECT provider, beneid, amount, claimstartdt, claimid, min(received_at) AS received_at
    FROM claims
    WHERE claimid IS NOT NULL AND provider IS NOT NULL AND beneid IS NOT NULL
      AND claimstartdt IS NOT NULL
    GROUP BY ALL
)
SELECT *, first(claimid) OVER service AS original_claimid,
       first(received_at) OVER service AS original_received_at
FROM billed
WINDOW service AS (PARTITION BY provider, beneid, amount, claimstartdt
                   ORDER BY received_at, claimid)
QUALIFY claimid <> original_claimid
