WITH {{error_runs}}
SELECT attempt_id, batch_id, keyword,
    row_number() OVER (PARTITION BY batch_id ORDER BY start_time, attempt_id) AS cooldown_no,
    end_time + INTERVAL 3600 SECONDS AS resume_at
FROM error_runs
WHERE due
