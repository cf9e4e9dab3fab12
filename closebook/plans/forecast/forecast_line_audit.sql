WITH lines AS (
    SELECT *, coalesce(currency = 'EUR_AOP_YR2', false) AS plan_rate,
           EXISTS (FROM master_codes WHERE list_name = 'forecast_kpi' AND code = plan_item)
               AS mapped
    FROM forecast_extract
)
SELECT oru, currency,
       CASE WHEN NOT mapped AND NOT plan_rate THEN 'UNMAPPED_ITEM'
            WHEN (plan_rate OR currency IN ('EUR', 'USD')
                  OR (currency = 'LC' AND plan_item = 'NUM_DAYS')) IS NOT TRUE THEN 'OTHER_CURRENCY'
            WHEN coalesce(oru, 'P30011') = 'P30011' AND (NOT mapped OR plan_item = '192410_BA')
                THEN 'EXCLUDED_UNIT'
            WHEN regexp_full_match(time_label, '[0-9]{4}[.](TOTAL|Q[1-4]|0[1-9]|1[0-2])')
                THEN 'CLEAN'
            ELSE 'BAD_PERIOD' END AS outcome,
       count(*) AS line_count, sum(amount) AS amount
FROM lines
GROUP BY ALL
