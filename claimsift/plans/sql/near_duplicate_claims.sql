-- uses: claims
SELECT DISTINCT provider, beneid, amount,
       a.claimid AS first_claimid, a.claimstartdt AS first_date,
       b.claimid AS second_claimid, b.claimstartdt AS second_date,
       (b.claimstartdt - a.claimstartdt)::INT AS days_apart
FROM claims a JOIN claims b USING (provider, beneid, amount)
WHERE a.claimid <> b.claimid AND b.claimstartdt - a.claimstartdt BETWEEN 1 AND 3
