-- Reads the relation `chosen`, the ids of the processes to synchronise.
WITH offered AS (
    SELECT *, count(*) OVER (PARTITION BY process_id, employee_code) AS answers
    FROM ${eligibility_snapshot} WHERE process_id IN (FROM chosen)
)
SELECT * FROM eligibility
WHERE process_id NOT IN (FROM chosen)
   OR (process_id, employee_code)
       IN (SELECT (process_id, employee_code) FROM offered WHERE answers > 1)
UNION ALL BY NAME
SELECT o.* EXCLUDE (answers) REPLACE (if(g.process_id IS NULL, o.scope_id, g.scope_id) AS scope_id),
       CASE WHEN g.hidden_flag_frozen = 1 THEN g.hidden_flag WHEN o.status_code = 0 THEN 1 END
           AS hidden_flag,
       g.hidden_flag_frozen
FROM offered o
LEFT JOIN eligibility g ON g.process_id = o.process_id AND g.employee_code = o.employee_code
WHERE answers = 1
