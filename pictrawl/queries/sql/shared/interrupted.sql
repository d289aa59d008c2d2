last_attempts AS (
    SELECT *, count(*) OVER (PARTITION BY batch_id, engine, row_number) AS n_tries
    FROM (SELECT DISTINCT * FROM run_attempts)
    QUALIFY row_number() OVER (PARTITION BY batch_id, engine ORDER BY start_time DESC, attempt_id DESC) = 1
),
interrupted AS (
    SELECT batch_id, engine, row_number AS start_row, keyword, end_row, start_time AS last_started_at
    FROM last_attempts
    WHERE end_time IS NULL OR (error_message IS NOT NULL AND n_tries < 3)
)
