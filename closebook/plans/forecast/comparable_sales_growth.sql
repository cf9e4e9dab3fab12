WITH sales AS (FROM ${forecast_normalize} WHERE amount IS NOT NULL)
SELECT c.oru, c.type_period, c.period_no, count(*) AS product_count,
       sum(c.amount) AS current_sales, sum(p.amount) AS prior_sales,
       (current_sales - prior_sales)::DOUBLE / nullif(prior_sales, 0) AS growth_rate
FROM sales c
JOIN sales p ON p.oru IS NOT DISTINCT FROM c.oru AND p.mru IS NOT DISTINCT FROM c.mru
    AND p.type_period = c.type_period AND p.period_no = c.period_no
WHERE c.code = 'SALES_CSG_COMP_CY' AND p.code = 'SALES_CSG_COMP_LY'
GROUP BY c.oru, c.type_period, c.period_no
