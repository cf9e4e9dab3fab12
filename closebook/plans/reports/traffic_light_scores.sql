-- Reads the relation `paired`.
SELECT *, if(measured = 0 AND baseline = 0, -polarity,
             1 - (polarity * (baseline - measured) > 0)::INTEGER
               - (20 * polarity * (baseline - measured) > abs(baseline))::INTEGER) AS score
FROM paired
