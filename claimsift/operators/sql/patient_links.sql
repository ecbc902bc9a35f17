-- The distinct pairs of provider and patient.
-- uses: claims
SELECT DISTINCT provider, beneid FROM claims WHERE provider IS NOT NULL AND beneid IS NOT NULL
