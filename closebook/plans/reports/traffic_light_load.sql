SELECT oru, mru, team, object_key, kpi_key, type_period, fiscal_year, month_no, currency,
       prompt_date, 'TL' AS data_type,
       (min(first_key) OVER (PARTITION BY comparison, oru, mru, kpi_key))[:6] || '5' AS column_key,
       comparison AS column_label, score::DECIMAL(26, 6) AS amount
FROM ${scored_places}
WHERE prompt_date = DATE '2024-05-31'
