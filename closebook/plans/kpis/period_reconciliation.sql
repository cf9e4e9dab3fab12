WITH quarters AS (
    SELECT sources, code, oru, mru, data_type, fiscal_year, currency,
           if(type_period = 'ITQ', period_no, (period_no + 2) // 3) AS quarter_no,
           sum(amount) FILTER (type_period = 'ITQ') AS quarter_amount,
           sum(amount) FILTER (type_period = 'ITM') AS months_amount,
           count(DISTINCT period_no) FILTER (type_period = 'ITM') AS months
    FROM kpi_results
    WHERE type_of_calc = 'VAL' AND code NOT IN ('DSO_Recivables', 'DPO_Recivables', 'REP_WC')
      AND amount IS NOT NULL AND period_no BETWEEN 1 AND 12
    GROUP BY ALL
)
SELECT * EXCLUDE (months), quarter_amount - months_amount AS difference,
       months::INTEGER AS months_found
FROM quarters
WHERE quarter_no BETWEEN 1 AND 4 AND abs(difference) > 0.01
