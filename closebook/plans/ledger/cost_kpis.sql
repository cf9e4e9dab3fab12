WITH kept AS (
    SELECT *, ri_group = '1. Sales' AS sales, cost_indicator = 'Target' AS target,
           functional_area = 'Commercial' AS selling, functional_area = 'Manufacturing' AS making
    FROM ledger_lines
    WHERE fiscal_year = 2024 AND in_scope = 1 AND in_oru_scope = 1
      AND ri_group IN ('1. Sales', '2. IWD Costs') AND cost_indicator IN ('Target', 'Actuals')
), levels AS (
    SELECT *, 0 AS level, 'S00100' AS sls_mkt_key FROM kept
    UNION ALL
    SELECT *, 1, 'S' || business FROM kept
    WHERE business_name IN ('SLS_MKT_1', 'SLS_MKT_2', 'SLS_MKT_3')
), measured AS (
    SELECT *, unnest(map_entries(MAP {
        'SALES_TARGET_TPW': sales AND target,
        'SALES_TPW': sales AND NOT target,
        'IWD_TARGET_TPW': NOT sales AND target,
        'SELLEX_TARGET_TPW': NOT sales AND target AND selling,
        'COGS_TARTET_TPW': NOT sales AND target AND making,
        'SELLEX_TPW': NOT sales AND NOT target,
        'COGS_TPW': NOT sales AND NOT target AND making,
        'IWD_TOTAL_TPW': NOT sales AND NOT target AND (making OR selling)
    })) AS measure
    FROM levels
)
SELECT 'IWD' AS source_name, measure.key AS kpi_key, sls_mkt_key, 'PD0100' AS mru, 'L00100' AS oru,
       'ALL' AS comm_team, 'Actual' AS data_type, 'ITM' AS type_period, period_no AS month_no,
       2024 AS fiscal_year, 'EUR' AS currency, sum(if(measure.value, actual_eur, 0)) AS amount
FROM measured
GROUP BY measure.key, level, sls_mkt_key, period_no
HAVING amount IS NOT NULL
