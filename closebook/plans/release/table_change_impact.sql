WITH RECURSIVE objects AS (
    SELECT *, 'DEV_DB.' || object_schema || '.' || object_name AS own_name
    FROM schema_objects WHERE database_name = 'DEV_DB'
), uses AS (
    SELECT DISTINCT object_schema, object_name, own_name,
           unnest(regexp_extract_all(ddl_text, '(?:^|[^\w$])(DEV_DB[.][\w$]+[.][\w$]+)', 1)) AS used
    FROM objects
), walk AS (
    SELECT object_schema AS table_schema, object_name AS table_name, object_schema, object_name,
           [own_name] AS way
    FROM objects WHERE object_type = 'BASE TABLE'
    UNION
    SELECT table_schema, table_name, u.object_schema, u.object_name, list_append(way, u.own_name)
    FROM walk JOIN uses u ON u.used = way[-1]
    WHERE NOT list_contains(way, u.own_name)
)
SELECT * EXCLUDE (way), (min(len(way)) - 1)::INTEGER AS distance
FROM walk
GROUP BY ALL
HAVING distance > 0
