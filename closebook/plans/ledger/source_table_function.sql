SELECT sources AS source_name, code AS kpi_key, data_type, fiscal_year, period_no AS month_no,
       currency, count(*) AS row_count, count(amount) AS value_count, sum(amount) AS amount
FROM kpi_results
WHERE type_period = 'ITM'
GROUP BY ALL
