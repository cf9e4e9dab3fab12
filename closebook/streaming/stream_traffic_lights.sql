WITH paired AS (
    SELECT c.* EXCLUDE (data_type, column_key, column_label, amount), p.factor AS polarity,
           max(amount) FILTER (column_label[4:] = ' Act CY') AS measured,
           max(amount) FILTER (column_label[4:] = ' FC CY') AS baseline
    FROM report_cells c
    JOIN master_codes p ON p.list_name = 'polarity' AND p.code = c.kpi_key
    WHERE p.mapped_to = 'TL_ITM_ACTvsFC' AND p.factor IS NOT NULL
      AND column_label[:3] = strftime(prompt_date, '%b')
      AND column_label[4:] IN (' Act CY', ' FC CY')
    GROUP BY ALL
)
SELECT * RENAME (measured AS actual_amount, baseline AS forecast_amount)
FROM ${traffic_light_scores}
