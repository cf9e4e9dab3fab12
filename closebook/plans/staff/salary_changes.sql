WITH kept AS (
    SELECT * FROM employee_history WHERE start_date IS NOT NULL AND annual_salary IS NOT NULL
    QUALIFY version_id = max(version_id) OVER (PARTITION BY employee_code, start_date)
)
SELECT n.employee_code, n.start_date, o.annual_salary AS old_salary, n.annual_salary AS new_salary,
       n.annual_salary::DOUBLE / nullif(o.annual_salary, 0) - 1 AS change_rate
FROM kept n
ASOF JOIN kept o ON o.employee_code = n.employee_code AND o.start_date < n.start_date
WHERE n.annual_salary <> o.annual_salary
