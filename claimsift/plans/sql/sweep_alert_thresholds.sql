-- uses: score_flagged_claims
SELECT score_percent::INT AS score_percent, risk_percent, count(claimid) AS alerts,
       count(DISTINCT provider) AS alerted_providers, count(is_fraud) AS labelled_alerts,
       count(*) FILTER (is_fraud = 1) AS confirmed_alerts, avg(is_fraud) AS hit_rate
FROM (SELECT range AS score_percent, unnest([30, 50, 70]) AS risk_percent FROM range(10, 100, 10))
LEFT JOIN score_flagged_claims
       ON fraud_score > score_percent / 100 AND risk_score > risk_percent / 100
      AND claimid IS NOT NULL AND provider IS NOT NULL
GROUP BY ALL
