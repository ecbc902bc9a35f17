-- uses: staged_alerts
WITH signed AS (
    SELECT *, unnest([attendingphysician, operatingphysician]) AS physician FROM staged_alerts
)
SELECT physician,
       count(DISTINCT claimid) FILTER (physician = attendingphysician) AS attended_claims,
       count(DISTINCT claimid) FILTER (physician = operatingphysician) AS operated_claims,
       count(DISTINCT claimid) AS alerted_claims, count(DISTINCT provider) AS provider_count,
       max(fraud_score) AS max_fraud_score
FROM signed
WHERE claimid IS NOT NULL AND physician IS NOT NULL
GROUP BY physician
