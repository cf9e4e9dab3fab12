SELECT kpi_code,
       CASE WHEN (regexp_matches(fiscal_year_period, '^[0-9]{3}')
                  AND regexp_matches(fiscal_year_period, '[0-9]{4}$')) IS NOT TRUE THEN 'BAD_PERIOD'
            WHEN NOT EXISTS (FROM master_codes WHERE list_name = 'scenario_kpi' AND code = kpi_code)
                THEN 'UNMAPPED_KPI_CODE'
            WHEN NOT EXISTS (FROM master_codes WHERE list_name = 'oru_level' AND code = oru
                             AND (code <> 'L00100' OR lvl04 = 'L00100')) THEN 'UNMAPPED_ORU'
            WHEN NOT EXISTS (FROM master_codes WHERE list_name = 'mru_level' AND code = mru
                             AND (code NOT LIKE 'BS____' OR lvl04 LIKE 'BS____'))
                THEN 'UNMAPPED_MRU'
            ELSE 'CLEAN' END AS outcome,
       count(*) AS line_count, sum(cy_actual) AS cy_actual
FROM scenario_wide
GROUP BY ALL
