-- uses: patient_states
WITH changes AS (
    SELECT *
    FROM patient_states
    QUALIFY (dob, dod, chronic_condition_count) IS DISTINCT FROM
            lag((dob, dod, chronic_condition_count)) OVER (PARTITION BY beneid ORDER BY received_at)
)
SELECT beneid, received_at AS valid_from,
       lead(received_at) OVER (PARTITION BY beneid ORDER BY received_at) AS valid_to,
       dob, dod, chronic_condition_count
FROM changes
