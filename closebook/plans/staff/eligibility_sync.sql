WITH chosen AS (SELECT process_id FROM merit_processes WHERE status_id <> 3)
SELECT * FROM ${synced_grid}
