WITH {{manifests}},
{{judged_downloads}},
tries AS (
    SELECT keyword, url, list(n_bytes ORDER BY fetched_at, download_id) AS sizes
    FROM judged_downloads
    GROUP BY keyword, url
),
placed AS (
    SELECT keyword, url,
        sizes[1] IS NULL AS retried,
        coalesce(sizes[1], sizes[2]) AS n_bytes,
        row_number() OVER (PARTITION BY keyword ORDER BY url) AS place,
        count(*) OVER (PARTITION BY keyword) // 4 AS quarter
    FROM (SELECT DISTINCT keyword, url FROM listed) LEFT JOIN tries USING (keyword, url)
),
shared AS (
    SELECT *, CASE WHEN place > 3 * quarter THEN 3 ELSE (place - 1) // quarter END::INTEGER AS worker
    FROM placed
),
numbered AS (
    SELECT *,
        CASE WHEN retried
            THEN count(*) OVER (PARTITION BY keyword, worker)
                + row_number() OVER (PARTITION BY keyword, worker, retried ORDER BY url)
            ELSE row_number() OVER (PARTITION BY keyword, worker ORDER BY url)
        END AS number
    FROM shared
)
SELECT keyword, url, worker, retried,
    CASE WHEN n_bytes IS NOT NULL THEN keyword || '_' || worker || '_' || number || '.jpg' END AS file_name,
    n_bytes
FROM numbered
