WITH sound AS (FROM employee_history WHERE start_date <= end_date), covered AS (
    SELECT v.version_id, v.employee_code, v.start_date, v.end_date, max(e.end_date) AS covered_to
    FROM sound v
    JOIN sound e ON e.employee_code = v.employee_code
        AND (e.start_date, e.version_id) < (v.start_date, v.version_id)
    GROUP BY ALL
)
SELECT version_id, employee_code, 'OVERLAP' AS fault,
       (least(covered_to, end_date) - start_date + 1)::INTEGER AS day_count
FROM covered WHERE start_date <= covered_to
UNION ALL
SELECT version_id, employee_code, 'GAP', (start_date - covered_to - 1)::INTEGER
FROM covered WHERE start_date - covered_to > 1
UNION ALL
SELECT version_id, employee_code, 'INVALID', NULL
FROM employee_history ANTI JOIN sound USING (version_id)
