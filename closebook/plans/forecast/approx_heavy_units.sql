SELECT oru, (sum(count(*)) OVER ())::BIGINT AS total_lines, count(*) AS line_count
FROM forecast_extract
WHERE oru IS NOT NULL
GROUP BY oru
QUALIFY 100 * line_count >= total_lines
