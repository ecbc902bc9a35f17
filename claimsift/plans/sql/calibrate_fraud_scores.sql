-- The rising fit at a bin is the greatest, over all starts, of the least mean over all ends.
-- uses: model_inputs, model_scores
WITH bins AS (
    SELECT floor(fraud_score * 1000)::INT AS score_bin, count(*) AS claim_rows,
           sum(is_fraud)::BIGINT AS fraud_rows
    FROM model_inputs JOIN model_scores USING (features)
    WHERE in_use AND is_fraud IS NOT NULL
    GROUP BY ALL
), spans AS (
    SELECT a.score_bin AS start_bin, b.score_bin,
           sum(b.fraud_rows) OVER onward / sum(b.claim_rows) OVER onward AS rate
    FROM bins a JOIN bins b ON a.score_bin <= b.score_bin
    WINDOW onward AS (PARTITION BY a.score_bin ORDER BY b.score_bin)
), floors AS (
    SELECT score_bin, min(rate) OVER (PARTITION BY start_bin ORDER BY score_bin DESC) AS least_rate
    FROM spans
)
SELECT bins.*, max(least_rate) AS calibrated_score
FROM bins JOIN floors USING (score_bin)
GROUP BY ALL
