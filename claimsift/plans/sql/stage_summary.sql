SELECT flag_type, count(*) AS stage_count, round(avg(fraud_score), 3) AS avg_score,
       (rank() OVER (ORDER BY count(*) DESC))::INT AS count_rank
FROM fraud_alerts_stage
GROUP BY flag_type
