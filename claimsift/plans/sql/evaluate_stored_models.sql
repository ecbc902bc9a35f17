-- uses: model_inputs, model_scores
WITH ranked AS (
    SELECT model_name, is_fraud, fraud_score,
           rank() OVER (PARTITION BY model_name ORDER BY fraud_score)
           + (count(*) OVER (PARTITION BY model_name, fraud_score) - 1) / 2 AS mid_rank
    FROM model_inputs JOIN model_scores USING (features)
    WHERE is_fraud IS NOT NULL
)
SELECT model_name, count(is_fraud) AS labelled_rows, count(*) FILTER (is_fraud = 1) AS fraud_rows,
       (sum(mid_rank * is_fraud) - fraud_rows * (fraud_rows + 1) / 2)
       / nullif(fraud_rows * (labelled_rows - fraud_rows), 0) AS roc_auc,
       avg((fraud_score - is_fraud) ** 2) AS brier_score,
       avg(is_fraud) FILTER (fraud_score > 0.5) AS alert_precision,
       avg((fraud_score > 0.5)::INT) FILTER (is_fraud = 1) AS alert_recall
FROM (SELECT DISTINCT model_name FROM model_trees) LEFT JOIN ranked USING (model_name)
GROUP BY model_name
