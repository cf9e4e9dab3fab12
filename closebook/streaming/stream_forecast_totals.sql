SELECT m.mapped_to AS code, oru, currency, time_label[:4]::INTEGER AS fiscal_year,
       time_label[6:]::INTEGER AS period_no, count(*) AS line_count, sum(amount) AS amount,
       max(exported_at) AS last_exported_at
FROM forecast_extract l
JOIN master_codes m ON m.list_name = 'forecast_kpi' AND m.code = l.plan_item
WHERE currency IN ('EUR', 'USD') AND regexp_full_match(time_label, '[0-9]{4}[.](0[1-9]|1[0-2])')
GROUP BY ALL
