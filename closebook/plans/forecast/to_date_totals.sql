-- Reads the relation `facts`.
SELECT * EXCLUDE (amount), sum(amount)::DECIMAL(26, 6) AS amount
FROM (
    SELECT * REPLACE (0 AS period_no, 'YTD' AS type_period)
    FROM (FROM facts WHERE type_period = 'ITM' AND period_no <= 5)
    UNION ALL
    SELECT * REPLACE (0 AS period_no, 'YTQ' AS type_period)
    FROM (FROM facts WHERE type_period = 'ITQ' AND period_no <= 2)
)
GROUP BY ALL
