WITH routines AS (
    SELECT *, [string_split(trim(piece, ' '), ' ') || ['']
               FOR piece IN string_split(argument_signature[2:-2], ',')] AS pieces
    FROM schema_objects
    WHERE object_type IN ('FUNCTION', 'PROCEDURE') AND argument_signature IS NOT NULL
)
SELECT database_name, object_schema, object_type, object_name, argument_signature,
       generate_subscripts(pieces, 1)::INTEGER AS arg_no, unnest(pieces)[1] AS arg_name,
       unnest(pieces)[2] AS arg_type,
       '( ' || array_to_string([words[2] FOR words IN pieces], ', ') || ')' AS type_signature
FROM routines
