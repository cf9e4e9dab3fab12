SELECT * FROM employee_history
WHERE DATE '2024-05-31' BETWEEN start_date AND end_date
QUALIFY version_id = max(version_id) OVER (PARTITION BY employee_code)
