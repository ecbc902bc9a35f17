-- The record that counts for each patient and time of receipt.
-- uses: patient_records
SELECT *
FROM patient_records
WHERE beneid IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY beneid, received_at
    ORDER BY chronic_condition_count DESC, dod DESC NULLS LAST, dob DESC NULLS LAST
)
