SELECT CASE WHEN oru IS NULL THEN 'MISSING' WHEN oru = 'L00100' THEN 'TOTAL'
            WHEN oru LIKE 'L2000_' THEN 'GROUP' WHEN oru SIMILAR TO 'L3[0-9]{4}' THEN 'MARKET'
            WHEN oru LIKE 'L1%' THEN 'INTERNAL' WHEN oru SIMILAR TO '[0-9]+' THEN 'LEAF'
            ELSE 'OTHER' END AS oru_class,
       CASE WHEN mru IS NULL THEN 'MISSING' WHEN mru = 'PD0100' THEN 'TOTAL'
            WHEN length(mru) = 6 AND mru[:2] IN ('BS', 'BU', 'B,') THEN 'BUSINESS'
            WHEN starts_with(mru, 'LI_') THEN 'LINE' ELSE 'OTHER' END AS mru_class,
       count(*) AS row_count, count(DISTINCT oru) AS oru_count, count(DISTINCT mru) AS mru_count
FROM kpi_results
GROUP BY ALL
