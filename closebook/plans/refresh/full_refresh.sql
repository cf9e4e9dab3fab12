WITH steps(step_no, step_name, rows_written) AS (
    SELECT 1, 'forecast_load', count(*) FROM ${forecast_load} WHERE sources = 'BPC_MGMK'
    UNION ALL SELECT 2, 'growth_kpi_load', count(*) FROM ${growth_kpi_load}
    UNION ALL SELECT 3, 'forecast_accuracy_load', count(*) FROM ${forecast_accuracy_load}
    UNION ALL SELECT 4, 'scenario_rollup_load', count(*) FROM ${scenario_rollup_load}
    UNION ALL SELECT 5, 'traffic_light_load', count(*) FROM ${traffic_light_load}
)
SELECT step_no, step_name, 'COMPLETED' AS run_status, rows_written FROM steps
UNION ALL
SELECT 0, 'TOTAL', 'COMPLETED', sum(rows_written)::BIGINT FROM steps
