-- Reads the relation `forecast` and the one-value relation `scenario`.
WITH spliced AS ${spliced_quarters}, marked AS (
    SELECT *, coalesce(type_period IN ('ITQ', 'YTQ', 'FY') AND NOT starts_with(mru, 'LI_')
                       AND code IN (SELECT code FROM spliced), false) AS in_slice
    FROM forecast
)
SELECT * EXCLUDE (in_slice), 'KEEP' AS merge_action FROM marked WHERE NOT in_slice
UNION ALL BY NAME
SELECT s.*, if(t.in_slice, 'UPDATE', 'INSERT') AS merge_action
FROM spliced s
LEFT JOIN (FROM marked WHERE in_slice) t
    USING (code, oru, mru, data_type, fiscal_year, period_no, type_period, currency, type_of_calc)
