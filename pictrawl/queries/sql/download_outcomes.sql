WITH {{judged_downloads}},
tries AS (
    SELECT *, row_number() OVER (PARTITION BY keyword, url ORDER BY fetched_at, download_id) AS try_no
    FROM judged_downloads
    QUALIFY try_no <= 4
)
SELECT keyword, url,
    ok AS succeeded,
    try_no::INTEGER AS tries_used,
    status AS last_status,
    fetched_at AS finished_at,
    CASE WHEN NOT ok THEN string_split(error_message, '。')[1] END AS short_error
FROM tries
WINDOW same_url AS (PARTITION BY keyword, url)
QUALIFY try_no = coalesce(min(try_no) FILTER (ok) OVER same_url, max(try_no) OVER same_url)
