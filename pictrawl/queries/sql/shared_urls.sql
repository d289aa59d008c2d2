WITH {{judged_downloads}}
SELECT url,
    count(DISTINCT keyword) AS n_keywords,
    count(*) AS n_downloads,
    first(keyword ORDER BY fetched_at, download_id) AS first_keyword,
    (sum(n_bytes) - first(n_bytes ORDER BY fetched_at, download_id))::BIGINT AS spare_bytes
FROM judged_downloads
WHERE ok
GROUP BY url
HAVING n_keywords >= 2
