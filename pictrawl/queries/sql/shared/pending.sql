pending AS (
    SELECT keyword, url,
        count(download_id) AS n_tries,
        last(status ORDER BY fetched_at, download_id) AS last_status,
        max(fetched_at) AS last_tried_at
    FROM (SELECT DISTINCT keyword, url FROM listed) LEFT JOIN judged_downloads USING (keyword, url)
    GROUP BY keyword, url
    HAVING bool_or(ok) IS NOT TRUE
)
