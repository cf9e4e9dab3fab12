WITH ratings AS (SELECT version_id, unnest(ratings, recursive := true) FROM employee_history)
SELECT DISTINCT e.process_id, e.employee_code, e.scope_id, e.payee_id, e.status_code, e.job_code,
       r.performance, r.talent, coalesce(d.country_code, '') AS country_code, d.annual_salary,
       coalesce(d.nb_of_months, 12) AS nb_of_months
FROM ${eligible_versions} e
LEFT JOIN ratings r ON r.version_id = e.version_id AND r.rating_year = e.process_year
LEFT JOIN employee_history d ON d.employee_code = e.employee_code
    AND list_contains(e.company_codes, d.company_code)
    AND e.data_cutoff BETWEEN d.start_date AND d.end_date
