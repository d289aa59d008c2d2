merged_log AS (
    SELECT *, bool_or(update_id IS NULL) OVER (PARTITION BY engine, keyword, row_number) AS was_saved
    FROM (SELECT * FROM run_log UNION ALL BY NAME SELECT * FROM log_updates)
    QUALIFY row_number() OVER (
        PARTITION BY engine, keyword, row_number ORDER BY update_id IS NULL, end_time DESC, update_id DESC
    ) = 1
)
