SELECT employee_code, line[2] AS manager_code, line[-1] AS root_code,
       (len(line) - 1)::INTEGER AS lvl
FROM ${reporting_lines}
WHERE stop IS NULL
