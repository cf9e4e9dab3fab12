WITH followed AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY relative_path ORDER BY change_id) AS ended_at,
           date_diff('second', changed_at, ended_at) AS seconds
    FROM stage_files WHERE relative_path IS NOT NULL
)
SELECT change_id, relative_path, ended_at, if(seconds >= 0, seconds, NULL) AS elapsed_seconds,
       printf('%d:%02d:%02d', elapsed_seconds // 3600, elapsed_seconds // 60 % 60,
              elapsed_seconds % 60) AS elapsed_hms,
       strftime(timezone('Europe/Warsaw', timezone('UTC', changed_at)), '%y%m%d_%H%M_')
           || string_split(relative_path, '/')[-1] AS backup_name
FROM followed
WHERE change_action = 'INSERT'
