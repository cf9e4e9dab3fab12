SELECT ancestor_code AS employee_code, count(*) FILTER (distance = 1) AS direct_reports,
       count(*) AS team_size, max(distance) AS team_depth, sum(annual_salary) AS team_payroll
FROM ${hierarchy_closure} JOIN ${staff_at_close} USING (employee_code)
GROUP BY ancestor_code
