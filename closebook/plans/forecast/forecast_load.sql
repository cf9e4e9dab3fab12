WITH facts AS ${forecast_normalize},
real_units AS (FROM facts UNION ALL FROM ${to_date_totals}),
forecast AS (FROM real_units UNION ALL FROM ${synthetic_units}),
scenario AS (SELECT 'BPC_RoFo(006.2024)')
SELECT * FROM kpi_results WHERE sources IS DISTINCT FROM 'BPC_MGMK'
UNION ALL BY NAME
SELECT * EXCLUDE (merge_action), 'BPC_MGMK' AS sources, code AS calc_name
FROM ${merged_quarters}
WHERE NOT (coalesce(oru LIKE 'L2000_', true)
           AND coalesce(length(mru) = 6 AND mru[:2] IN ('BS', 'BU', 'B,'), true))
