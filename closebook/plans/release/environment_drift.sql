WITH objects AS ${named_objects}
SELECT object_schema, obj_type, count(*) FILTER (t.database_name IS NULL) AS source_only,
       count(s.database_name || t.database_name)
           - count(*) FILTER (upper(s.ddl_text) = upper(t.as_tested)) AS different,
       count(*) FILTER (s.database_name IS NULL) AS target_only,
       count(*) FILTER (upper(s.ddl_text) = upper(t.as_tested)) AS same
FROM (FROM objects WHERE database_name = 'TEST_DB') s
FULL JOIN (
    SELECT *, replace(ddl_text, 'PROD_DB.', 'TEST_DB.') AS as_tested
    FROM objects WHERE database_name = 'PROD_DB'
) t USING (object_schema, obj_type, obj_name)
GROUP BY ALL
