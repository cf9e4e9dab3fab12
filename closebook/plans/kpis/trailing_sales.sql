WITH recent AS (
    SELECT *, list_reverse(list(amount) OVER (
        PARTITION BY oru, mru ORDER BY fiscal_year, period_no ROWS 6 PRECEDING
    )) AS amounts
    FROM ${monthly_sales}
)
SELECT * EXCLUDE (amounts), amounts[2] AS previous_amount, amounts[7] AS amount_6_back,
       list_sum(amounts[:3]) AS sum_3, list_sum(amounts) AS sum_7
FROM recent
