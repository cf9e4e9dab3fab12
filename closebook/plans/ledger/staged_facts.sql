-- What load_all_sources loads, without the ids.
SELECT * FROM ${cost_kpis}
UNION ALL
SELECT sources, code, NULL, mru, oru, NULL, data_type, type_period, period_no, fiscal_year,
       currency, amount
FROM kpi_results
UNION ALL
SELECT 'CELLS', kpi_key, NULL, mru, oru, team, data_type, type_period, month_no, fiscal_year,
       currency, amount
FROM report_cells
