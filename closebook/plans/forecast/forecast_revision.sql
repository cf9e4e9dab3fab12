WITH after AS (
    SELECT {code: code, oru: oru, mru: mru, fiscal_year: fiscal_year, period_no: period_no,
            type_period: type_period, currency: currency} AS figure, sum(amount) AS amount
    FROM ${forecast_normalize} WHERE type_period IN ('ITM', 'ITQ', 'FY') GROUP BY ALL
), before AS (
    SELECT {code: code, oru: oru, mru: mru, fiscal_year: fiscal_year, period_no: period_no,
            type_period: type_period, currency: currency} AS figure, sum(amount) AS amount
    FROM ${published_forecast} WHERE type_period IN ('ITM', 'ITQ', 'FY') GROUP BY ALL
)
SELECT unnest(coalesce(a.figure, b.figure)),
       CASE WHEN b.figure IS NULL THEN 'ADDED' WHEN a.figure IS NULL THEN 'DROPPED'
            ELSE 'CHANGED' END AS change_kind,
       b.amount AS old_amount, a.amount AS new_amount, a.amount - b.amount AS difference
FROM after a FULL JOIN before b ON a.figure IS NOT DISTINCT FROM b.figure
WHERE a.figure IS NULL OR b.figure IS NULL OR a.amount IS DISTINCT FROM b.amount
