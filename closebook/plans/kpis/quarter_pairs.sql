WITH sums AS (
    SELECT oru, mru, type_data, quarter, sum([comp_03, comp_06, comp_09, comp_12][quarter]) AS sales
    FROM (SELECT *, unnest([1, 2, 3, 4]) AS quarter FROM growth_wide)
    WHERE source_system = 'EFR' AND bmc_select = 'BMC' AND csg_bu = 'CSG' AND period_view = 'ITQ'
      AND starts_with(mru, 'BS')
    GROUP BY ALL
    HAVING sales IS NOT NULL
)
SELECT a.oru, a.mru, a.type_data[7:]::INTEGER AS fiscal_year, a.quarter AS period_no,
       a.sales AS actual, f.sales AS forecast
FROM sums a
JOIN sums f ON f.oru IS NOT DISTINCT FROM a.oru AND f.mru = a.mru AND f.quarter = a.quarter
    AND f.type_data = 'FC' || a.type_data[7:] || ['001', '004', '007', '010'][a.quarter]
WHERE a.type_data IN ('Actual2023', 'Actual2024') OR (a.type_data = 'Actual2022' AND a.quarter = 4)
