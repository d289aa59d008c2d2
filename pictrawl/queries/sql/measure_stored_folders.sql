WITH {{judged_downloads}},
writes AS (
    SELECT keyword, fetched_at, download_id, n_bytes,
        split_part(string_split(url, '/')[-1], '?', 1) AS stem,
        stem || if(regexp_matches(lower(stem), '\.(jpg|jpeg|png)$'), '', '.jpg') AS name
    FROM judged_downloads
    WHERE ok
),
held AS (
    SELECT runs.keyword, run_date, name,
        min(fetched_at)::DATE AS first_date,
        max(fetched_at)::DATE AS last_date,
        last(n_bytes ORDER BY fetched_at, download_id) AS n_bytes
    FROM (SELECT DISTINCT keyword, fetched_at::DATE AS run_date FROM downloads) AS runs
    LEFT JOIN writes ON writes.keyword = runs.keyword AND fetched_at::DATE <= run_date
    GROUP BY ALL
)
SELECT keyword, run_date,
    count(*) FILTER (first_date = run_date) AS n_added,
    count(*) FILTER (first_date < run_date AND last_date = run_date) AS n_replaced,
    count(*) FILTER (lower(name) NOT IN ('.jpg', '.jpeg', '.png')) AS image_count,
    coalesce(sum(n_bytes), 0)::BIGINT AS total_bytes,
    round_even(total_bytes / 1048576, 2) AS total_size_mb
FROM held
GROUP BY keyword, run_date
