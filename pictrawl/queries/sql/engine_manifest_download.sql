WITH {{manifests}},
urls AS (
    SELECT engine, url, count(DISTINCT keyword) AS n_keywords
    FROM listed
    WHERE engine IS NOT NULL
    GROUP BY engine, url
),
only_tries AS (
    SELECT url, first(octet_length(body) ORDER BY fetched_at, download_id) AS n_bytes
    FROM downloads
    GROUP BY url
)
SELECT engine, url,
    engine || '_' || row_number() OVER (PARTITION BY engine ORDER BY url) || '.jpg' AS file_name,
    n_keywords, n_bytes
FROM urls LEFT JOIN only_tries USING (url)
