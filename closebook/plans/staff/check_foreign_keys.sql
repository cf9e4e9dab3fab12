WITH children(child_table, child_column, missing_key, parent) AS (
    SELECT 'eligibility', 'process_id', process_id::VARCHAR, 'processes' FROM eligibility
    UNION ALL SELECT 'eligibility', 'employee_code', employee_code, 'staff' FROM eligibility
    UNION ALL SELECT 'employee_history', 'manager_code', manager_code, 'staff' FROM employee_history
    UNION ALL
    SELECT 'employee_history', 'company_code', company_code, 'list company' FROM employee_history
    UNION ALL SELECT 'employee_history', 'job_code', job_code, 'list job' FROM employee_history
    UNION ALL SELECT 'scenario_wide', 'oru', oru, 'list oru_level' FROM scenario_wide
    UNION ALL SELECT 'scenario_wide', 'mru', mru, 'list mru_level' FROM scenario_wide
), parents(missing_key, parent) AS (
    SELECT process_id::VARCHAR, 'processes' FROM merit_processes
    UNION ALL SELECT employee_code, 'staff' FROM employee_history
    UNION ALL SELECT code, 'list ' || list_name FROM master_codes
)
SELECT child_table, child_column, missing_key, count(*) AS row_count
FROM children ANTI JOIN parents USING (missing_key, parent)
WHERE missing_key IS NOT NULL
GROUP BY ALL
