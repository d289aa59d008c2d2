api_attempts AS (
    SELECT DISTINCT *, error_message IS NOT NULL OR coalesce(image_count, 0) < 5000 AS is_error
    FROM run_attempts
    WHERE engine = 'photoapi' AND end_time IS NOT NULL
),
stretches AS (
    SELECT *,
        sum((NOT is_error)::INTEGER) OVER (PARTITION BY batch_id ORDER BY start_time, attempt_id) AS stretch
    FROM api_attempts
),
error_runs AS (
    SELECT *,
        sum(is_error::INTEGER) OVER (PARTITION BY batch_id, stretch ORDER BY start_time, attempt_id) AS run,
        is_error AND run % 5 = 0 AS due
    FROM stretches
)
