-- uses: stream_summary_report
SELECT * REPLACE (round(avg_fraud_score, 3) AS avg_fraud_score,
                  round(avg_claim_amt, 2) AS avg_claim_amt),
       (rank() OVER (ORDER BY flagged_count DESC))::INT AS report_rank
FROM stream_summary_report
