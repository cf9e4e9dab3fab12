SELECT * EXCLUDE (sources, calc_name) FROM kpi_results WHERE sources = 'BPC_MGMK'
