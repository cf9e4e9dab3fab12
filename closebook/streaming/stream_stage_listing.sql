SELECT relative_path, change_id, changed_at, size_bytes,
       (SELECT count(*) FROM stage_files s
        WHERE s.relative_path = c.relative_path AND s.change_action = 'INSERT') AS uploads
FROM ${current_files} c
