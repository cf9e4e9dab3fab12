-- Reads the relations `forecast` and `figures`, and pairs each period with those before it.
WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY oru, mru, type_period ORDER BY fiscal_year, period_no
    ) AS place
    FROM figures JOIN ${period_lengths} USING (type_period, fiscal_year, period_no)
    WHERE flow IS NOT NULL
), added AS (
    SELECT p.oru, p.mru, p.type_period, p.fiscal_year, p.period_no, p.balance, e.place, e.flow,
           e.days, sum(e.flow) OVER backwards AS flows, sum(e.days) OVER backwards - e.days AS whole
    FROM numbered p
    JOIN numbered e ON e.oru IS NOT DISTINCT FROM p.oru AND e.mru IS NOT DISTINCT FROM p.mru
        AND e.type_period = p.type_period AND p.place - e.place BETWEEN 0 AND 6
    WHERE p.fiscal_year = 2024
    WINDOW backwards AS (PARTITION BY p.oru, p.mru, p.type_period, p.place ORDER BY e.place DESC)
)
SELECT oru, mru, type_period, fiscal_year, period_no,
       first(whole ORDER BY place DESC) FILTER (flows > balance) AS whole_days,
       first(whole + days::DOUBLE * (balance - flows + flow) / nullif(flow, 0) ORDER BY place DESC)
           FILTER (flows > balance) AS prorated_days
FROM added
GROUP BY ALL
