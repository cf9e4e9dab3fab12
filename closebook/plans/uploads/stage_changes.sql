WITH earlier AS (
    SELECT relative_path, size_bytes, changed_at FROM stage_files
    WHERE relative_path IS NOT NULL AND changed_at < TIMESTAMP '2024-04-15'
    QUALIFY change_id = max(change_id) OVER (PARTITION BY relative_path)
        AND change_action = 'INSERT'
), later AS (
    SELECT relative_path, size_bytes, changed_at FROM ${current_files}
), changes AS (
    SELECT *, 'DELETE' AS change_action FROM (FROM earlier EXCEPT FROM later)
    UNION ALL
    SELECT *, 'INSERT' FROM (FROM later EXCEPT FROM earlier)
)
SELECT relative_path, change_action, size_bytes, changed_at,
       count(*) OVER (PARTITION BY relative_path) = 2 AS overwritten
FROM changes
