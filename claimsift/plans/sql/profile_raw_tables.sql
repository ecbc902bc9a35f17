WITH inpatient AS (SELECT COLUMNS(*)::TEXT FROM raw_inpatient),
outpatient AS (SELECT COLUMNS(*)::TEXT FROM raw_outpatient),
beneficiary AS (SELECT COLUMNS(*)::TEXT FROM raw_beneficiary),
cells AS (
    SELECT 'raw_inpatient' AS table_name, *
    FROM inpatient UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_outpatient', *
    FROM outpatient UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_beneficiary', *
    FROM beneficiary UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_labels', *
    FROM raw_labels UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
), declared AS (
    SELECT 'raw_inpatient' AS table_name, column_name FROM (DESCRIBE raw_inpatient)
    UNION ALL SELECT 'raw_outpatient', column_name FROM (DESCRIBE raw_outpatient)
    UNION ALL SELECT 'raw_beneficiary', column_name FROM (DESCRIBE raw_beneficiary)
    UNION ALL SELECT 'raw_labels', column_name FROM (DESCRIBE raw_labels)
)
SELECT table_name, column_name, count(cells.table_name) AS row_count,
       count(cells.table_name) - count(value) AS null_count,
       count(DISTINCT if(column_name LIKE '%amt%' AND value = '-0.0', '0.0', value))
           AS distinct_count,
       CASE WHEN column_name LIKE '%dt' OR column_name IN ('dob', 'dod')
            THEN count(value) FILTER (NOT regexp_full_match(value, '\d{4}-\d\d-\d\d')
                                      OR value < '0001' OR try_cast(value AS DATE) IS NULL)
       END AS bad_dates
FROM declared LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name
