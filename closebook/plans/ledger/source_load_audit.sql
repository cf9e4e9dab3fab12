WITH sources(step_name, rows_written) AS (
    SELECT 'F_STG_SRC_RESULTS', count(*) FROM kpi_results
    UNION ALL SELECT 'F_STG_SRC_CELLS', count(*) FROM report_cells
    UNION ALL SELECT 'F_STG_SRC_COSTS', count(*) FROM ${cost_kpis}
)
SELECT step_name, 'COMPLETED' AS run_status, rows_written FROM sources
UNION ALL
SELECT 'load_all_sources', 'COMPLETED', sum(rows_written)::BIGINT FROM sources
