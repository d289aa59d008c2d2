WITH {{judged_captures}},
stretches AS (
    SELECT *,
        sum((NOT blocked)::INTEGER) OVER (PARTITION BY crawl_id, engine, keyword ORDER BY fetched_at, capture_id)
            AS stretch
    FROM judged_captures
),
runs AS (
    SELECT *,
        row_number() OVER (PARTITION BY crawl_id, engine, keyword, stretch ORDER BY fetched_at, capture_id) AS run
    FROM stretches
    WHERE blocked
)
SELECT crawl_id, engine, keyword,
    count(*) AS n_blocked,
    max(run) AS longest_run,
    max(run) >= 5 AS abandoned,
    min(fetched_at) FILTER (run = 5) AS abandoned_at
FROM runs
GROUP BY crawl_id, engine, keyword
