SELECT oru, mru, fiscal_year, period_no, max(amount) AS amount
FROM kpi_results
WHERE code = 'MIX_ADJ_Sales_3rds' AND data_type = 'ACTUAL' AND currency = 'EUR'
  AND type_period = 'ITM' AND period_no BETWEEN 1 AND 12 AND oru IS NOT NULL AND mru IS NOT NULL
  AND fiscal_year IS NOT NULL AND amount IS NOT NULL
GROUP BY ALL
