WITH {{judged_downloads}}
SELECT coalesce(engine, 'merged') AS engine,
    date_trunc('hour', fetched_at) AS hour_start,
    count(*) AS n_requests,
    count(*) FILTER (ok) AS n_ok,
    coalesce(sum(n_bytes) FILTER (ok), 0)::BIGINT AS ok_bytes
FROM judged_downloads
GROUP BY ALL
