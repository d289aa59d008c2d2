WITH {{judged_log}},
tries AS (
    SELECT attempt.*,
        row_number() OVER (PARTITION BY engine, keyword, row_number ORDER BY attempt.start_time, attempt_id)
            AS try_no,
        attempt.end_time IS NOT NULL AND attempt.error_message IS NULL AS completed,
        attempt.end_time IS NOT NULL AND attempt.error_message IS NOT NULL AS crashed
    FROM (SELECT DISTINCT * FROM run_attempts) attempt JOIN run_log USING (engine, keyword, row_number)
    WHERE attempt.start_time > run_log.end_time
    QUALIFY try_no <= 3
),
summed AS (
    SELECT engine, keyword, row_number,
        count(*) AS n_tries,
        count(*) FILTER (crashed) AS n_crashed,
        min(try_no) FILTER (completed) AS first_completed,
        first(coalesce(image_count, 0) ORDER BY try_no) FILTER (completed) AS n_images
    FROM tries
    GROUP BY engine, keyword, row_number
)
SELECT engine, keyword, row_number, reason,
    CASE
        WHEN n_images < minimum THEN 'short'
        WHEN n_images IS NOT NULL THEN 'success'
        WHEN n_crashed = 3 THEN 'crashed'
        ELSE 'open'
    END AS outcome,
    coalesce(first_completed, n_tries, 0)::INTEGER AS tries_used,
    coalesce(n_images, if(n_crashed = 3, 0, image_count)) AS image_count
FROM judged_log LEFT JOIN summed USING (engine, keyword, row_number)
WHERE reason IS NOT NULL
