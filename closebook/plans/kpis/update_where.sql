WITH mended AS (
    SELECT *, upper(trim(data_type, ' ')) AS word,
           if(word IN ('ACTUAL', 'AOP'), word, data_type) AS label,
           coalesce(calc_name, code) AS name
    FROM kpi_results
)
SELECT m.* EXCLUDE (word, label, name) REPLACE (label AS data_type, name AS calc_name),
       label IS DISTINCT FROM m.data_type OR name IS DISTINCT FROM m.calc_name AS changed
FROM mended m
