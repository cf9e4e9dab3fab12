WITH pairs AS ${quarter_pairs}, trained AS (
    SELECT oru, count(*) AS training_pairs,
           coalesce(sum(actual::DOUBLE * forecast) / nullif(sum(forecast::DOUBLE * forecast), 0), 1)
               AS bias_factor
    FROM pairs WHERE fiscal_year < 2024 GROUP BY oru
)
SELECT t.oru, training_pairs, count(p.actual) AS test_pairs, bias_factor,
       sum(abs(actual - forecast)) AS raw_error, sum(bias_factor * forecast) AS corrected_forecast,
       sum(actual) AS actual_total
FROM trained t
LEFT JOIN pairs p ON p.oru IS NOT DISTINCT FROM t.oru AND fiscal_year = 2024 AND period_no = 1
GROUP BY ALL
