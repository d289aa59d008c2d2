WITH {{interrupted}}
SELECT batch_id, engine, listed.row_number, listed.keyword, start_row,
    row_number() OVER (PARTITION BY batch_id, engine ORDER BY listed.row_number) AS queue_position
FROM interrupted JOIN keywords listed ON listed.row_number BETWEEN start_row AND end_row
WHERE listed.keyword IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM run_attempts later
    WHERE later.engine = interrupted.engine
        AND later.row_number = listed.row_number
        AND later.keyword = listed.keyword
        AND later.start_time > last_started_at
        AND later.end_time IS NOT NULL
        AND later.error_message IS NULL
)
