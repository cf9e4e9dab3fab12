-- A period starts at each version that no earlier one reaches.
WITH sound AS (
    SELECT *, dense_rank() OVER (
        ORDER BY employee_code, company_code, job_code, grade_code, annual_salary
    ) AS post
    FROM employee_history WHERE start_date <= end_date
), starts AS (
    SELECT DISTINCT post, start_date FROM sound v
    WHERE NOT EXISTS (
        FROM sound e
        WHERE e.post = v.post AND e.start_date < v.start_date AND v.start_date - e.end_date <= 1
    )
)
SELECT employee_code, company_code, job_code, grade_code, annual_salary, s.start_date,
       max(end_date) AS end_date, count(*) AS version_count
FROM sound v ASOF JOIN starts s ON s.post = v.post AND s.start_date <= v.start_date
GROUP BY ALL
