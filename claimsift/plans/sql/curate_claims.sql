-- uses: enriched_claims
SELECT * EXCLUDE (received_at) FROM enriched_claims
