WITH rules AS (
    SELECT version_id, employee_code, unnest([
        ('REQUIRED', 'payee_id', payee_id IS NULL),
        ('REQUIRED', 'start_date', start_date IS NULL),
        ('REQUIRED', 'end_date', end_date IS NULL),
        ('TOO_LONG', 'family_name', length(family_name) > 150),
        ('TOO_LONG', 'job_code', length(job_code) > 10)
    ]::STRUCT(rule_name VARCHAR, failed_column VARCHAR, broken BOOLEAN)[], recursive := true)
    FROM employee_history
), coded AS (
    SELECT version_id, employee_code, unnest(['company', 'job', 'grade']) AS list_name,
           unnest([company_code, job_code, grade_code]) AS code
    FROM employee_history
), breaches AS (
    SELECT * EXCLUDE (broken) FROM rules WHERE broken
    UNION ALL
    SELECT version_id, employee_code, 'NO_PARENT', list_name || '_code'
    FROM coded ANTI JOIN master_codes USING (list_name, code)
    WHERE code IS NOT NULL
)
SELECT * FROM breaches
UNION ALL
SELECT version_id, employee_code, 'DUPLICATE', 'employee_code, start_date'
FROM employee_history
ANTI JOIN breaches USING (version_id)
ANTI JOIN ${constrained_table_load} USING (version_id)
