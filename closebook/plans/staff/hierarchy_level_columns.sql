SELECT employee_code, line[-1] AS lvl01, line[-2] AS lvl02, line[-3] AS lvl03, line[-4] AS lvl04,
       array_to_string(list_reverse(line), '/') AS code_path,
       NOT EXISTS (FROM ${staff_at_close} s WHERE s.manager_code = r.employee_code) AS is_leaf
FROM ${reporting_lines} r
WHERE stop IS NULL
