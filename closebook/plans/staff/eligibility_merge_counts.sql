WITH keys AS (
    SELECT process_id, coalesce(offered, 0) AS offered, coalesce(held, 0) AS held
    FROM (SELECT process_id, employee_code, count(*) AS offered
          FROM ${eligibility_snapshot} GROUP BY ALL)
    FULL JOIN (SELECT process_id, employee_code, count(*) AS held FROM eligibility GROUP BY ALL)
        USING (process_id, employee_code)
)
SELECT process_id, count(*) FILTER (offered = 1 AND held = 0) AS inserted,
       coalesce(sum(held) FILTER (offered = 1), 0)::BIGINT AS updated,
       coalesce(sum(held) FILTER (offered = 0), 0)::BIGINT AS deleted,
       count(*) FILTER (offered > 1) AS ambiguous_keys
FROM merit_processes LEFT JOIN keys USING (process_id)
WHERE status_id <> 3
GROUP BY process_id
