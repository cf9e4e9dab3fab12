WITH accepted AS (
    SELECT * FROM employee_history
    WHERE payee_id IS NOT NULL AND start_date IS NOT NULL AND end_date IS NOT NULL
      AND coalesce(length(family_name), 0) <= 150 AND coalesce(length(job_code), 0) <= 10
      AND (company_code IS NULL
           OR company_code IN (SELECT code FROM master_codes WHERE list_name = 'company'))
      AND (job_code IS NULL OR job_code IN (SELECT code FROM master_codes WHERE list_name = 'job'))
      AND (grade_code IS NULL
           OR grade_code IN (SELECT code FROM master_codes WHERE list_name = 'grade'))
    QUALIFY version_id = min(version_id) OVER (PARTITION BY employee_code, start_date)
)
SELECT version_id, row_number() OVER (ORDER BY version_id) AS id, employee_code, payee_id,
       family_name, company_code, job_code, grade_code, start_date, end_date
FROM accepted
