WITH newest AS (
    SELECT DISTINCT ON (employee_code) * FROM employee_history
    ORDER BY start_date DESC NULLS LAST, version_id DESC
)
SELECT process_id, employee_code, n.job_code, n.annual_salary, true AS was_matched
FROM eligibility JOIN newest n USING (employee_code)
UNION ALL
SELECT process_id, employee_code, job_code, annual_salary, false
FROM eligibility ANTI JOIN newest USING (employee_code)
