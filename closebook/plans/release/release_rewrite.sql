-- A definition is cut into words and single other characters, and changed piece by piece.
WITH pieces AS (
    SELECT *, regexp_extract_all(ddl_text, '(?s)[A-Za-z0-9_$]+|.') AS parts,
           if(obj_type IN ('FUNCTION', 'PROCEDURE'), list_position(parts, 'RETURNS'), 0) AS header
    FROM ${release_objects} WHERE to_release = 1
), unquoted AS (
    SELECT *, array_to_string([if(p = '"' AND i < header, '', p) FOR p, i IN parts], '') AS text
    FROM pieces
), recut AS (
    SELECT *, regexp_extract_all(text, '(?s)[A-Za-z0-9_$]+|.') AS words,
           list_position(words, object_name) AS own_name
    FROM unquoted
)
SELECT object_schema, release_no, obj_type, obj_name,
       array_to_string([
           if(i = own_name, 'PROD_DB.' || object_schema || '.', '')
               || if(word = 'DEV_DB' AND words[i + 1] = '.', 'PROD_DB', word)
           FOR word, i IN words
       ], '') AS release_ddl,
       if(obj_type = 'TABLE' AND obj_status = 'DIFFERENT', '_TRANS_COPY_' || object_name, NULL)
           AS backup_name
FROM recut
