SELECT * FROM kpi_results
UNION ALL
SELECT 'LEDGER', ri_01, r_market, p_bg, data_type, fiscal_year, period_no, 'ITM', 'EUR', NULL, NULL,
       sum(actual_eur)::DECIMAL(26, 6)
FROM ledger_lines
GROUP BY ri_01, r_market, p_bg, data_type, fiscal_year, period_no
