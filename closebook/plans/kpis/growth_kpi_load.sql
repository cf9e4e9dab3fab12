WITH series AS (
    SELECT *, 'CSG' AS code FROM growth_wide
    WHERE source_system = 'EFR' AND select_led = 'TOTAL' AND bmc_select IN ('BMC', 'TOTAL')
    UNION ALL
    SELECT *, 'CSG-' || bu_technology FROM growth_wide
    WHERE source_system = 'VIPP_BU' AND mru IN ('BU4032', 'BU4035', 'BU0118', 'BU9174', 'BU9540')
), scenarios(type_data, data_type, fiscal_year) AS (
    VALUES ('A2024', 'AOP', 2024), ('Actual2023', 'Actual', 2023), ('Actual2024', 'Actual', 2024),
           ('FC2024004', 'RoFo(004.2024)', 2024)
), picks(period_view, cell, type_period, period_no, only_for) AS (
    SELECT 'ITM', range, 'ITM', range, NULL FROM range(1, 13)
    UNION ALL SELECT 'YTD', range, 'YTD', range, NULL FROM range(1, 13)
    UNION ALL SELECT 'ITQ', 3 * range, 'ITQ', range, NULL FROM range(1, 5)
    UNION ALL VALUES ('YTD', 13, 'FY', 12, NULL), ('YTD', 6, 'YTQ', 0, NULL),
                     ('YTD', 5, 'YTQ', 0, 'Actual')
)
SELECT '4Years' AS sources, code, oru,
       CASE WHEN mru = 'Agriculture' AND oru = 'L00100' THEN 'AGRI_incl_Flu'
            WHEN mru IN ('Agriculture', 'Agri_Excl_Fluence') THEN 'AGRI' ELSE mru END AS mru,
       data_type, fiscal_year, period_no::INTEGER AS period_no,
       type_period, 'EUR' AS currency, 'PER' AS type_of_calc, NULL::VARCHAR AS calc_name,
       [growth_01, growth_02, growth_03, growth_04, growth_05, growth_06, growth_07, growth_08,
        growth_09, growth_10, growth_11, growth_12, growth_fy][cell] AS amount
FROM series JOIN scenarios USING (type_data) JOIN picks USING (period_view)
WHERE amount IS NOT NULL AND coalesce(only_for, data_type) = data_type
