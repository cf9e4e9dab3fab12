SELECT row_number() OVER (
    ORDER BY sources, code, oru, mru, data_type, fiscal_year, period_no, type_period, currency,
             type_of_calc, calc_name, amount
) AS id, *
FROM kpi_results
