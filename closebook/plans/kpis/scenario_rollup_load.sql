WITH cells AS (
    SELECT kpi_code, oru, mru, fiscal_year_period AS label,
           unnest(['Actual', 'Actual', 'RoFo(004.2024)', 'AOP']) AS data_type,
           unnest([ly_actual, cy_actual, fc, tgt]) AS cell
    FROM scenario_wide
    WHERE regexp_matches(label, '^[0-9]{3}') AND regexp_matches(label, '[0-9]{4}$')
), markets AS (
    SELECT code, unnest([0, 3, 4]) AS level, unnest([NULL, lvl03, lvl04]) AS unit
    FROM master_codes WHERE list_name = 'oru_level' AND (code <> 'L00100' OR lvl04 = 'L00100')
), products AS (
    SELECT code, unnest([0, 3, 4]) AS level, unnest([NULL, lvl03, lvl04]) AS unit
    FROM master_codes
    WHERE list_name = 'mru_level' AND (code NOT LIKE 'BS____' OR lvl04 LIKE 'BS____')
), totals AS (
    SELECT k.mapped_to AS kpi, data_type, label[-4:] AS year, label[:3] AS month,
           o.level AS market_level, o.unit AS market, p.level, p.unit AS product, sum(cell) AS cells
    FROM cells c
    JOIN master_codes k ON k.list_name = 'scenario_kpi' AND k.code = c.kpi_code
    JOIN markets o ON o.code = c.oru
    JOIN products p ON p.code = c.mru
    WHERE cell <> 0 AND o.level + p.level > 0
    GROUP BY ALL
)
SELECT 'NMC' AS sources, kpi AS code, coalesce(market, 'L00100') AS oru,
       coalesce(product, 'PD0100') AS mru, data_type, year::INTEGER AS fiscal_year,
       month::INTEGER AS period_no, 'ITM' AS type_period, 'EUR' AS currency, 'VAL' AS type_of_calc,
       NULL::VARCHAR AS calc_name, (cells * 1000000)::DECIMAL(26, 6) AS amount
FROM totals
WHERE market_level = 0 OR oru <> 'L00100'
   OR NOT (mru LIKE 'BS____' OR mru LIKE 'BU____' OR mru LIKE 'B,____')
