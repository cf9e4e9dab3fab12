"""Release planning for promoting database objects between environments."""
