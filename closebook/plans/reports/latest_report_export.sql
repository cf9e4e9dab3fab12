SELECT row_number() OVER (
    ORDER BY oru, kpi_key, column_key, mru, team, object_key, type_period, fiscal_year, month_no,
             currency, data_type, column_label, amount
) AS line_no, *
FROM report_cells
WHERE prompt_date = (SELECT max(prompt_date) FROM report_cells)
