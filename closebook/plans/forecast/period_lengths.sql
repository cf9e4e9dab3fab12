-- Reads the relation `forecast`.
SELECT type_period, fiscal_year, period_no, amount AS days
FROM forecast
WHERE code = 'NUM_DAYS' AND amount IS NOT NULL AND type_period IN ('ITM', 'ITQ')
GROUP BY type_period, fiscal_year, period_no, amount
QUALIFY row_number() OVER (
    PARTITION BY type_period, fiscal_year, period_no ORDER BY count(*) DESC, amount DESC
) = 1
