WITH cells AS (
    SELECT *, unnest([
        ('sources', sources, true, NULL), ('code', code, true, 100), ('oru', oru, true, 40),
        ('mru', mru, true, 40), ('data_type', data_type, true, 20),
        ('fiscal_year', fiscal_year::VARCHAR, true, NULL),
        ('period_no', period_no::VARCHAR, true, NULL), ('type_period', type_period, true, 3),
        ('currency', currency, true, 20), ('type_of_calc', type_of_calc, false, 3),
        ('calc_name', calc_name, false, 100), ('amount', amount::VARCHAR, true, NULL)
    ]::STRUCT(name VARCHAR, text VARCHAR, required BOOLEAN, width INTEGER)[]) AS cell
    FROM kpi_results
)
SELECT if(cell.text IS NULL, 'REQUIRED', 'TOO_LONG') AS rule_name, cell.name AS failed_column,
       * EXCLUDE (cell)
FROM cells
WHERE (cell.required AND cell.text IS NULL) OR length(cell.text) > cell.width
