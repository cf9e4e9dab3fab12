SELECT change_id, relative_path,
       timezone('Europe/Warsaw', timezone('UTC', changed_at)) AS arrived_local
FROM stage_files
WHERE change_action = 'INSERT' AND relative_path IS NOT NULL
