WITH {{planned}},
{{judged_captures}},
landed AS (
    SELECT url, good, blocked, capture_id, count(*) OVER (PARTITION BY url) AS n_landed
    FROM judged_captures
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY good DESC, fetched_at DESC, capture_id DESC) = 1
)
SELECT template_id, keyword, page, url,
    CASE WHEN good THEN 'good' WHEN n_landed IS NULL THEN 'missing' WHEN blocked THEN 'blocked' ELSE 'failed' END
        AS state,
    coalesce(n_landed, 0) AS n_captures,
    capture_id
FROM (SELECT DISTINCT template_id, keyword, page, url FROM planned) LEFT JOIN landed USING (url)
