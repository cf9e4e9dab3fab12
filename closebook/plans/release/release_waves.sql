-- Each step lists everything that can be in place by then; an object's wave is its first step.
WITH RECURSIVE flagged AS (
    SELECT *, 'DEV_DB.' || object_schema || '.' || object_name AS own_name
    FROM ${release_objects} WHERE to_release = 1
), production AS (
    SELECT coalesce(list('DEV_DB.' || object_schema || '.' || object_name), []) AS names
    FROM schema_objects WHERE database_name = 'PROD_DB'
), needy AS (
    SELECT *, [name FOR name IN regexp_extract_all(
                   ddl_text, '(?:^|[^\w$])(DEV_DB[.][\w$]+[.][\w$]+)', 1)
               IF name <> own_name] AS uses
    FROM flagged
), steps(wave, names) AS (
    SELECT 1, list_distinct(names) FROM production
    UNION ALL
    SELECT wave + 1, grown
    FROM (
        SELECT wave, names, list_distinct(names || coalesce(
            (SELECT list(own_name) FROM needy WHERE list_has_all(names, uses)), [])) AS grown
        FROM steps
    )
    WHERE len(grown) > len(names)
)
SELECT object_schema, release_no, obj_type, obj_name,
       (SELECT min(wave) FROM steps WHERE list_has_all(names, uses)) AS wave
FROM needy
