SELECT * FROM stage_files
WHERE relative_path IS NOT NULL
QUALIFY change_id = max(change_id) OVER (PARTITION BY relative_path) AND change_action = 'INSERT'
