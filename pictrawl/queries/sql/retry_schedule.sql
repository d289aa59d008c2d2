WITH numbered AS (
    SELECT *, row_number() OVER same_row AS attempt_no, lead(start_time) OVER same_row AS retried_at
    FROM (SELECT DISTINCT * FROM run_attempts)
    WINDOW same_row AS (PARTITION BY batch_id, engine, keyword, row_number ORDER BY start_time, attempt_id)
)
SELECT attempt_id,
    attempt_no::INTEGER AS attempt_no,
    CASE WHEN attempt_no > 2 THEN NULL WHEN engine = 'photoapi' THEN 30 * 2 ** (attempt_no - 1) ELSE 10 END::INTEGER
        AS wait_seconds,
    end_time + to_seconds(wait_seconds) AS next_attempt_at,
    retried_at,
    coalesce(retried_at < next_attempt_at, false) AS too_early
FROM numbered
WHERE end_time IS NOT NULL AND error_message IS NOT NULL
