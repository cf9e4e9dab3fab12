WITH statuses AS (
    SELECT process_id, employee_code, min(status_code) AS status FROM ${eligible_versions}
    GROUP BY ALL HAVING count(DISTINCT status_code) = 1
)
SELECT process_id, employee_code, coalesce(status, status_code) AS status_code,
       CASE WHEN status IS NULL OR hidden_flag_frozen = 1 THEN hidden_flag
            WHEN status = 0 THEN 1 END AS hidden_flag,
       hidden_flag_frozen, status IS NOT NULL AS updated
FROM eligibility LEFT JOIN statuses USING (process_id, employee_code)
