WITH by_market AS (
    SELECT *, unnest(['TOTAL', 'GROUP', 'MARKET']) AS oru_level,
           unnest(['L00100', r_mg, r_market]) AS oru
    FROM ledger_lines
), by_product AS (
    SELECT *, unnest(['TOTAL', 'GROUP', 'UNIT']) AS mru_level, unnest(['PD0100', p_bg, p_bu]) AS mru
    FROM by_market
)
SELECT ri_01, data_type, fiscal_year, oru_level, oru, mru_level, mru, count(*) AS line_count,
       sum(value_k_eur) AS value_k_eur
FROM by_product
WHERE oru_level <> 'TOTAL' OR mru_level <> 'TOTAL'
GROUP BY ALL
