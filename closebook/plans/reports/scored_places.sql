WITH dated AS (
    SELECT c.*, m.code AS comparison, p.factor AS polarity,
           [replace(replace(label, '{M}', strftime(prompt_date, '%b')),
                    '{Q}', 'Q' || quarter(prompt_date)) = column_label
            FOR label IN [m.measured, m.baseline]] AS is_side
    FROM report_cells c
    JOIN master_codes p ON p.list_name = 'polarity' AND p.code = c.kpi_key AND p.factor IS NOT NULL
    JOIN master_codes m ON m.list_name = 'comparison' AND m.code = p.mapped_to
), paired AS (
    SELECT * EXCLUDE (data_type, column_key, column_label, amount, is_side),
           max(amount) FILTER (is_side[1]) AS measured, max(amount) FILTER (is_side[2]) AS baseline,
           min(column_key) AS first_key
    FROM dated
    WHERE is_side[1] OR is_side[2]
    GROUP BY ALL
)
SELECT * FROM ${traffic_light_scores}
