-- The scoring attributes of every delivered patient record.
SELECT beneid, received_at,
       CASE WHEN regexp_full_match(COLUMNS('^do'), '\d{4}-\d\d-\d\d') AND COLUMNS('^do') > '0001'
            THEN try_cast(COLUMNS('^do') AS DATE) END,
       len(list_filter(conditions, lambda code: code = 1))::INT AS chronic_condition_count
FROM (SELECT *, list_value(*COLUMNS('^chroniccond_')) AS conditions FROM raw_beneficiary)
