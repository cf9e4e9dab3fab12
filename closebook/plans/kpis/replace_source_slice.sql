SELECT * FROM kpi_results WHERE sources IS NULL OR sources NOT IN ('NMC', 'MANUAL')
UNION ALL
SELECT 'NMC', kpi_code, oru, mru, 'Actual', fiscal_year_period[5:]::INTEGER,
       fiscal_year_period[:3]::INTEGER, 'ITM', 'EUR', 'VAL', NULL,
       (cy_actual * 1000000)::DECIMAL(26, 6)
FROM scenario_wide
WHERE cy_actual <> 0 AND regexp_full_match(fiscal_year_period, '[0-9]{3}[.][0-9]{4}')
