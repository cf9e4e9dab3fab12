WITH days AS (SELECT last_day(DATE '2023-01-01' + to_months(range)) AS month_end FROM range(24)),
standing AS (
    SELECT * FROM days JOIN employee_history ON month_end BETWEEN start_date AND end_date
    QUALIFY version_id = max(version_id) OVER (PARTITION BY employee_code, month_end)
)
SELECT month_end, company_code, count(*) AS headcount,
       count(*) FILTER (status_code = 0) AS inactive, sum(annual_salary) AS payroll
FROM standing
WHERE status_code IS NOT NULL AND coalesce(termination_date >= month_end, true)
GROUP BY ALL
