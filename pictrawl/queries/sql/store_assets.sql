WITH {{judged_downloads}},
named AS (
    SELECT *, split_part(string_split(url, '/')[-1], '?', 1) AS stem FROM judged_downloads WHERE ok
)
SELECT 'downloads/' || keyword || '/' || stem || if(regexp_matches(lower(stem), '\.(jpg|jpeg|png)$'), '', '.jpg')
        AS asset_path,
    last(download_id ORDER BY fetched_at, download_id) AS download_id,
    last(url ORDER BY fetched_at, download_id) AS url,
    last(n_bytes ORDER BY fetched_at, download_id) AS n_bytes,
    count(*) AS n_writes,
    count(DISTINCT url) AS n_urls
FROM named
GROUP BY asset_path
