WITH moment(moment) AS (VALUES (TIMESTAMP '2024-06-10')), files AS (
    SELECT relative_path, site, change_action FROM stage_files, moment
    WHERE changed_at < moment AND regexp_full_match(relative_path, 'sites/.*\.xls[xm]', 's')
    QUALIFY change_id = max(change_id) OVER (PARTITION BY relative_path)
), sessions AS (
    SELECT relative_path, locked_at, coalesce(released_at, moment) AS until, moment
    FROM file_locks, moment
    WHERE locked_at < moment AND until >= locked_at
), marked AS (
    SELECT *, EXISTS (
        FROM sessions earlier
        WHERE earlier.relative_path = own.relative_path
          AND earlier.locked_at < own.locked_at AND earlier.until >= own.locked_at
    ) AS continues
    FROM sessions own
)
SELECT relative_path, site, count(*) FILTER (until >= moment) AS open_locks,
       max(locked_at) FILTER (NOT continues) AS locked_since,
       date_diff('microsecond', locked_since, moment) // 1000000 AS held_seconds
FROM files JOIN marked USING (relative_path)
WHERE change_action = 'INSERT'
GROUP BY relative_path, site, moment
HAVING open_locks > 0
