WITH facts AS (SELECT * EXCLUDE (calc_name) FROM kpi_results WHERE type_of_calc = 'VAL')
SELECT * FROM ${to_date_totals}
