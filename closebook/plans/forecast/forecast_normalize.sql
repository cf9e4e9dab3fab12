WITH matched AS (
    SELECT l.*, m.code AS item, m.mapped_to,
           coalesce(l.currency = 'EUR_AOP_YR2', false) AS plan_rate,
           TRY_CAST(regexp_extract(l.time_label, '^[0-9]{4}') AS INTEGER) AS dated
    FROM forecast_extract l
    LEFT JOIN master_codes m ON m.list_name = 'forecast_kpi' AND m.code = l.plan_item
), kept AS (
    SELECT * FROM matched
    WHERE (plan_rate OR (item IS NOT NULL AND currency IN ('EUR', 'USD'))
                     OR (item = 'NUM_DAYS' AND currency = 'LC'))
      AND NOT (coalesce(oru, 'P30011') = 'P30011' AND coalesce(item, '192410_BA') = '192410_BA')
), recoded AS (
    SELECT coalesce(CASE WHEN plan_rate THEN
               MAP {2024: 'SALES_CSG_COMP_CY', 2023: 'SALES_CSG_COMP_LY'}[dated] END,
               mapped_to) AS code,
           coalesce(MAP {'P20004': 'L30023'}[oru],
                    if((oru, item) = ('P40005', '192410_BA'), 'L30011', NULL),
                    replace(oru, 'P', if(oru[:2] IN ('P2', 'P3'), 'L', ''))) AS oru,
           coalesce(MAP {'DLS001': 'BS9001', 'DLS004': 'BS9003', 'DLS005': 'BS9002'}[business],
                    business) AS mru,
           if(plan_rate, 2024, dated) AS fiscal_year,
           regexp_extract(time_label, '(TOTAL|Q[1-4]|[01][0-9])$') AS ending,
           if(plan_rate, 'EUR', currency) AS currency,
           amount
    FROM kept
)
SELECT code, oru, mru, 'BPC_RoFo(006.2024)' AS data_type, fiscal_year,
       if(ending = 'TOTAL', 12, TRY_CAST(ltrim(ending, 'Q') AS INTEGER)) AS period_no,
       MAP {'T': 'FY', 'Q': 'ITQ', '0': 'ITM', '1': 'ITM'}[ending[1]] AS type_period,
       currency, 'VAL' AS type_of_calc, sum(amount)::DECIMAL(26, 6) AS amount
FROM recoded
GROUP BY ALL
