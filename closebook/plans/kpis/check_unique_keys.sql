SELECT * EXCLUDE (calc_name, amount), count(*) AS row_count, min(amount) AS min_amount,
       max(amount) AS max_amount, count(DISTINCT coalesce(amount::VARCHAR, '')) > 1 AS conflicting
FROM kpi_results
GROUP BY ALL
HAVING count(*) > 1
