SELECT time_bucket(INTERVAL 5 MINUTE, changed_at) AS window_start,
       string_split(relative_path, '/')[:-2][1] AS top_folder,
       count(*) FILTER (change_action = 'INSERT') AS uploads,
       count(*) FILTER (change_action = 'DELETE') AS deletions,
       coalesce(sum(size_bytes) FILTER (change_action = 'INSERT'), 0)::BIGINT AS uploaded_bytes
FROM stage_files
WHERE relative_path IS NOT NULL
GROUP BY ALL
