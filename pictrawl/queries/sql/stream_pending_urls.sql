WITH {{judged_downloads}}
SELECT keyword, url,
    count(*) AS n_tries,
    max(fetched_at) AS last_tried_at,
    if(count(*) = 1, 'retry', 'given_up') AS state
FROM judged_downloads
GROUP BY keyword, url
HAVING NOT bool_or(ok)
