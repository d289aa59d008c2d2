WITH {{error_runs}}
SELECT batch_id,
    count(*) AS n_attempts,
    count(*) FILTER (due) AS n_cooldowns,
    last(run % 5 ORDER BY start_time, attempt_id)::INTEGER AS streak,
    last(end_time ORDER BY start_time, attempt_id) FILTER (due) + INTERVAL 3600 SECONDS AS resume_at
FROM error_runs
GROUP BY batch_id
