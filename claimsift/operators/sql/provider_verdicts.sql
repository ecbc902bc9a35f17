-- One verdict per labelled provider.
-- uses: provider_labels
SELECT provider, max(is_fraud) AS is_fraud FROM provider_labels GROUP BY provider
