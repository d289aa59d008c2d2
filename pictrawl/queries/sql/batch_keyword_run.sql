WITH tries AS (
    SELECT *,
        row_number() OVER (PARTITION BY batch_id, engine, keyword, row_number ORDER BY start_time, attempt_id)
            AS try_no,
        end_time IS NOT NULL AND error_message IS NULL AS completed,
        end_time IS NOT NULL AND error_message IS NOT NULL AS crashed
    FROM (SELECT DISTINCT * FROM run_attempts) JOIN keywords USING (row_number, keyword)
    QUALIFY try_no <= 3
),
deciders AS (
    SELECT *,
        min(start_time) OVER same_row AS first_start,
        if(crashed, 0, coalesce(image_count, 0)) AS n_images,
        CASE engine WHEN 'figure' THEN 1500 WHEN 'photoapi' THEN 5000 ELSE 0 END AS minimum
    FROM tries
    WINDOW same_row AS (PARTITION BY batch_id, engine, keyword, row_number)
    QUALIFY try_no = min(try_no) FILTER (completed) OVER same_row
        OR (try_no = 3 AND bool_and(crashed) OVER same_row)
),
entries AS (
    SELECT engine, keyword, row_number,
        if(crashed OR n_images < minimum, 'failed', 'success') AS status,
        'downloads/' || CASE
            WHEN crashed THEN keyword || '_failed'
            WHEN engine = 'photoapi' THEN replace(keyword, ' ', '_')
            ELSE keyword
        END AS folder_path,
        first_start AS start_time,
        end_time,
        round_even((epoch_us(end_time) - epoch_us(first_start)) / 600000, 0) / 100 AS duration_minutes,
        n_images AS image_count,
        round_even(if(crashed, 0, coalesce(total_bytes, 0)) / 1048576 * 100, 0) / 100 AS total_size_mb,
        coalesce(error_message, CASE WHEN n_images < minimum
            THEN 'Only ' || n_images || ' images, below the minimum of ' || minimum END) AS error_message
    FROM deciders
    QUALIFY row_number() OVER (PARTITION BY engine, keyword, row_number ORDER BY end_time DESC, batch_id DESC) = 1
)
SELECT * FROM entries
UNION ALL BY NAME
SELECT * FROM run_log ANTI JOIN entries USING (engine, keyword, row_number)
