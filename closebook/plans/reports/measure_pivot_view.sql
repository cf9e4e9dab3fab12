WITH cells AS (
    SELECT *, if(data_type = 'Actual', amount, NULL) AS actual FROM report_cells
    WHERE kpi_key IN ('50030010', '50030020', '50030030', '50020010', '50020020', '50020030',
                      '50010010', '50010020', '50010030', '50010040', '50060010', '50060020',
                      '50060030', '50060040', '50070010', '50070020')
)
SELECT * EXCLUDE (kpi_key, data_type, amount, actual),
    max(actual) FILTER (kpi_key = '50030010') AS sales_proj_chart_orderbook,
    max(actual) FILTER (kpi_key = '50030020') AS sales_proj_chart_actual,
    max(amount) FILTER (kpi_key = '50030020' AND data_type = 'Target') AS sales_proj_chart_target,
    max(actual) FILTER (kpi_key = '50030030') AS sales_proj_chart_weighted_funnel,
    max(actual) FILTER (kpi_key = '50020010') AS funnel_chart_weighted,
    max(actual) FILTER (kpi_key = '50020020') AS funnel_chart_unweighted,
    max(actual) FILTER (kpi_key = '50020030') AS funnel_chart_mat_win_rate,
    max(actual) FILTER (kpi_key = '50010010') AS average_visit_chart_adoption,
    max(actual) FILTER (kpi_key = '50010020') AS average_visit_chart_avg_visit_max,
    max(actual) FILTER (kpi_key = '50010030') AS average_visit_chart_avg_visit_min,
    max(actual) FILTER (kpi_key = '50010040') AS average_visit_chart_avg_visit,
    max(actual) FILTER (kpi_key = '50060010') AS proj_commit_date_accuracy_chart_input_problem,
    max(actual) FILTER (kpi_key = '50060020') AS proj_commit_date_accuracy_chart_delayed,
    max(actual) FILTER (kpi_key = '50060030') AS proj_commit_date_accuracy_chart_pulled_in,
    max(actual) FILTER (kpi_key = '50060040') AS proj_commit_date_accuracy_chart_output_correct,
    max(actual) FILTER (kpi_key = '50070010') AS customer_nps_chart_itq_nps,
    max(actual) FILTER (kpi_key = '50070020') AS customer_nps_chart_mat_nps
FROM cells
GROUP BY ALL
