WITH months AS (
    SELECT DISTINCT make_date(fiscal_year, period_no, 1) AS day FROM kpi_results
    WHERE type_period = 'ITM' AND fiscal_year BETWEEN 1900 AND 2999 AND period_no BETWEEN 1 AND 12
), shifted AS (
    SELECT day, day + INTERVAL 1 MONTH AS next_month, day + INTERVAL 3 MONTH AS next_quarter,
           if(month(day) = 12, next_month, day) AS loaded
    FROM months
)
SELECT year(day)::INTEGER AS rep_year, month(day)::INTEGER AS rep_month,
       quarter(day)::INTEGER AS rep_quarter,
       'EUR_AOP_YR' || [3, 1, 2][year(day) % 3 + 1] AS plan_currency,
       month(next_month)::INTEGER AS work_month, quarter(next_quarter)::INTEGER AS work_quarter,
       year(next_quarter)::INTEGER AS work_year, year(loaded)::INTEGER AS load_year,
       month(loaded)::INTEGER AS load_month, last_day(day) AS month_end,
       strftime(day, '%b') AS month_label, 'Q' || quarter(day) AS quarter_label
FROM shifted
