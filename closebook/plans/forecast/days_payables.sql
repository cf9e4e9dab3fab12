-- Reads the relation `forecast`.
WITH figures AS (
    SELECT oru, mru, type_period, fiscal_year, period_no,
           max(abs(amount)) FILTER (code = 'DPO_Recivables') AS balance,
           max(abs(amount)) FILTER (code = 'DPO_Adj_Cos') AS flow
    FROM forecast
    WHERE currency = 'EUR'
    GROUP BY ALL
)
SELECT oru, mru, type_period, fiscal_year, period_no, whole_days::DECIMAL(26, 6) AS dpo
FROM ${counted_back}
