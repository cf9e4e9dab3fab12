WITH scenarios AS (
    SELECT CASE code WHEN 'MIX_ADJ_Sales_3rds' THEN 'A_Sales_3rds'
                     WHEN 'VIPP Adjusted IGM' THEN 'VIPP_ADJ_IGM_Total' ELSE code END AS code,
           oru, mru, currency, period_no,
           max(amount) FILTER (data_type = 'ACTUAL') AS actual_amount,
           max(amount) FILTER (data_type = 'AOP') AS plan_amount,
           max(amount) FILTER (data_type = 'BPC_RoFo(004.2024)') AS forecast_amount
    FROM kpi_results
    WHERE type_period = 'ITM' AND type_of_calc = 'VAL' AND fiscal_year = 2024
      AND period_no BETWEEN 1 AND 5 AND data_type IN ('ACTUAL', 'AOP', 'BPC_RoFo(004.2024)')
    GROUP BY ALL
)
SELECT *, (actual_amount - plan_amount)::DECIMAL(38, 6) AS plan_gap,
       plan_gap::DOUBLE / nullif(abs(plan_amount), 0) AS plan_gap_rate
FROM scenarios
