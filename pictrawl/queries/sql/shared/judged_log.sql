judged_log AS (
    SELECT *,
        CASE engine WHEN 'figure' THEN 1500 WHEN 'photoapi' THEN 5000 ELSE 0 END AS minimum,
        CASE
            WHEN status = 'failed' THEN 'Failed status'
            WHEN image_count = 0 THEN 'Zero images'
            WHEN status = 'success' AND image_count < minimum THEN 'Insufficient images'
        END AS reason
    FROM run_log
)
