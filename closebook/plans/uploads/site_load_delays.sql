-- Tries every upload on every night, up to one on which only unreleased locks can be left.
WITH uploads AS (
    SELECT change_id, relative_path, site, changed_at FROM stage_files
    WHERE change_action = 'INSERT' AND regexp_full_match(relative_path, 'sites/.*\.xls[xm]', 's')
), moments(moment) AS (
    SELECT changed_at FROM stage_files
    UNION ALL SELECT unnest([locked_at, released_at]) FROM file_locks
), nights(night) AS (
    SELECT unnest(generate_series(min(moment)::DATE, max(moment)::DATE + 1, INTERVAL 1 DAY))
    FROM moments
), attempts AS (
    SELECT own.*, night::DATE AS day,
        NOT EXISTS (
            FROM stage_files later
            WHERE later.relative_path = own.relative_path
              AND later.change_id > own.change_id AND later.changed_at < night
        ) AS present,
        EXISTS (
            FROM file_locks held
            WHERE held.relative_path = own.relative_path
              AND locked_at < night AND coalesce(released_at >= night, true)
        ) AS locked
    FROM uploads own JOIN nights ON night > own.changed_at
)
SELECT change_id, relative_path, site, min(day) AS first_attempt,
       CASE WHEN bool_or(present AND NOT locked) THEN 'LOADED'
            WHEN bool_and(present) THEN 'STILL_LOCKED' ELSE 'SUPERSEDED' END AS outcome,
       min(day) FILTER (present AND NOT locked) AS loaded_on,
       (min(day) FILTER (NOT (present AND locked)) - first_attempt)::INTEGER AS missed_loads
FROM attempts
GROUP BY change_id, relative_path, site
