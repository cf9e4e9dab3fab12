-- Each employee's whole line upwards, itself first, and the manager code at which the line stops.
WITH RECURSIVE nodes AS ${staff_at_close}, walk AS (
    SELECT employee_code, [employee_code] AS line, manager_code AS stop FROM nodes
    UNION ALL
    SELECT w.employee_code, list_append(w.line, n.employee_code), n.manager_code
    FROM walk w JOIN nodes n ON n.employee_code = w.stop
    WHERE NOT list_contains(w.line, n.employee_code)
)
SELECT * FROM walk
QUALIFY len(line) = max(len(line)) OVER (PARTITION BY employee_code)
