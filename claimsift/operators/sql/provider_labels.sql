-- Every label row as 1 or 0.
SELECT provider,
       CASE WHEN upper(trim(potentialfraud, ' ')) = 'YES' THEN 1 ELSE 0 END AS is_fraud
FROM raw_labels
WHERE provider IS NOT NULL
