SELECT *, if(object_type = 'BASE TABLE', 'TABLE', object_type) AS obj_type,
       object_name || if(argument_signature IS NULL, '', '( ' || array_to_string(
           [split_part(trim(piece, ' '), ' ', 2)
            FOR piece IN string_split(argument_signature[2:-2], ',')], ', ') || ')') AS obj_name
FROM schema_objects
WHERE object_type <> 'FILE_FORMAT' OR NOT contains(object_name, '_TEMP_')
