SELECT employee_code,
       CASE WHEN stop = employee_code THEN 'IN_CYCLE' WHEN list_contains(line, stop)
            THEN 'BELOW_CYCLE' ELSE 'ORPHAN' END AS fault,
       coalesce(list_min(line[list_position(line, stop):]), stop) AS cause_code
FROM ${reporting_lines}
WHERE stop IS NOT NULL
