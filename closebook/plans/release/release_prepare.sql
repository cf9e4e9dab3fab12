SELECT object_schema, release_no, obj_type, obj_name, obj_status, to_release FROM ${release_objects}
