-- Reads the relation `forecast` and the one-value relation `scenario`.
WITH kpis(code, actual_code, any_product) AS (
    VALUES ('ADJ_ISM_Market', 'ADJ_ISM_Market', true),
           ('VIPP_ADJ_IGM_Total', 'VIPP Adjusted IGM', true),
           ('ADJ_Sellex_Market', 'ADJ_Sellex_Market', true),
           ('ADJ_Sellex_A&P', 'ADJ_Sellex_A&P', true),
           ('ADJ_Sellex_OFSE_Local', 'ADJ_Sellex_OFSE_Local', true),
           ('ADJ_Sellex_TPW', 'ADJ_Sellex_TPW', true),
           ('Adjustments_Restructuring', 'Adjustments_Restructuring', false),
           ('REP_WC', 'REP_WC', false)
), quarters AS (
    SELECT k.code, oru, mru, data_type, fiscal_year, period_no, currency, type_of_calc, amount
    FROM forecast f
    JOIN kpis k ON k.code = f.code AND (any_product OR mru = 'PD0100')
    WHERE type_period = 'ITQ' AND NOT starts_with(mru, 'LI_')
      AND (fiscal_year <> 2024 OR period_no >= 3)
    UNION ALL
    SELECT k.code, oru, mru, (FROM scenario), fiscal_year, period_no, currency, 'VAL', amount
    FROM kpi_results r
    JOIN kpis k ON k.actual_code = r.code AND (any_product OR mru = 'PD0100')
    WHERE type_period = 'ITQ' AND data_type = 'ACTUAL' AND fiscal_year = 2024 AND period_no < 3
), periods AS (
    SELECT *, period_no AS number, 'ITQ' AS type_period FROM quarters
    UNION ALL SELECT *, 0, 'YTQ' FROM quarters WHERE period_no <= 2
    UNION ALL SELECT *, 12, 'FY' FROM quarters
)
SELECT code, oru, mru, data_type, fiscal_year, number AS period_no, type_period, currency,
       type_of_calc, sum(amount)::DECIMAL(26, 6) AS amount
FROM periods
GROUP BY ALL
