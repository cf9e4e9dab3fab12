WITH chosen AS (SELECT process_id FROM merit_processes WHERE status_id <> 3 AND scope_code = 'SC01')
SELECT * FROM ${synced_grid}
