-- Reads the relation `forecast`.
WITH figures AS (
    SELECT oru, mru, type_period, fiscal_year, period_no,
           max(amount) FILTER (code = 'DSO_Recivables') AS balance,
           max(amount) FILTER (code = 'A_Sales_3rds')
               - coalesce(max(amount) FILTER (code = 'DSO_Discount'), 0) AS flow
    FROM (
        FROM forecast
        UNION ALL BY NAME
        SELECT * REPLACE ('A_Sales_3rds' AS code) FROM kpi_results r
        WHERE r.code = 'MIX_ADJ_Sales_3rds' AND data_type = 'ACTUAL' AND fiscal_year = 2023
    )
    WHERE currency = 'EUR'
    GROUP BY ALL
)
SELECT oru, mru, type_period, fiscal_year, period_no, prorated_days AS dso FROM ${counted_back}
