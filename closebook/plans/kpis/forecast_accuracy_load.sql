-- Whole millionths keep the half-up rounding exact.
WITH sums AS (
    SELECT oru, fiscal_year, period_no, (sum(forecast) * 1000000)::HUGEINT AS divisor,
           divisor - (sum(abs(actual - forecast)) * 1000000)::HUGEINT AS dividend
    FROM ${quarter_pairs}
    GROUP BY oru, fiscal_year, period_no
), scores AS (
    SELECT *, sign(dividend) * sign(divisor)
        * ((abs(dividend) * 2000000 + abs(divisor)) // nullif(2 * abs(divisor), 0)) AS millionths
    FROM sums
), kpis AS (
    SELECT 'FC_ACCU_HISTORICAL' AS code, 'PER' AS type_of_calc, oru, fiscal_year, period_no,
           millionths::DECIMAL(26, 0) * 0.000001 AS amount
    FROM scores
    UNION ALL
    SELECT 'FC_ACCU_HISTORICAL_RANK', 'RANK', if(oru = 'L30023', 'L20004', oru), fiscal_year,
           period_no,
           rank() OVER (PARTITION BY fiscal_year, period_no ORDER BY millionths DESC NULLS LAST)
    FROM scores
)
SELECT '4Years' AS sources, code, oru, 'PD0100' AS mru, 'NONE' AS data_type, fiscal_year, period_no,
       'ITQ' AS type_period, 'NONE' AS currency, type_of_calc, 'MANUAL' AS calc_name,
       amount::DECIMAL(26, 6) AS amount
FROM kpis
