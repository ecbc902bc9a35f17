-- uses: claims
SELECT provider, beneid, amount, claimstartdt, count(claimid) AS occurrence_count,
       count(DISTINCT claimid) AS distinct_claimids,
       amount * (count(DISTINCT claimid) - 1) AS excess_amount
FROM claims
GROUP BY provider, beneid, amount, claimstartdt
HAVING count(claimid) > 1
