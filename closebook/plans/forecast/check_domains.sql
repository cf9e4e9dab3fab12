SELECT 'currency' AS failed_column, currency AS bad_value, count(*) AS row_count,
       count(DISTINCT oru) AS unit_count
FROM forecast_extract
WHERE regexp_full_match(currency, 'EUR|USD|LC|EUR_AOP_YR[123]') IS NOT TRUE
GROUP BY currency
UNION ALL
SELECT 'plan_item', plan_item, count(*), count(DISTINCT oru)
FROM forecast_extract
WHERE (plan_item IN ('990010_ME', '990020_ME')) IS NOT TRUE
  AND NOT EXISTS (FROM master_codes WHERE list_name = 'forecast_kpi' AND code = plan_item)
GROUP BY plan_item
