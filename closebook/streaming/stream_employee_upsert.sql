SELECT DISTINCT ON (employee_code) employee_code, version_id, start_date, company_code,
       manager_code, status_code, annual_salary,
       count(*) OVER (PARTITION BY employee_code) AS versions_seen
FROM employee_history
WHERE start_date <= DATE '2024-05-31'
ORDER BY start_date DESC, version_id DESC
