WITH {{manifests}},
{{judged_downloads}},
{{pending}},
queued AS (
    SELECT lower(regexp_extract(url, '://([^/?#]*)', 1)) AS host, url,
        count(*) AS n_keywords,
        sum(n_tries)::BIGINT AS n_tries
    FROM pending
    GROUP BY url
)
SELECT host,
    row_number() OVER (PARTITION BY host ORDER BY n_tries, url) AS slot,
    url, n_keywords, n_tries,
    ((slot - 1) * 0.05)::DOUBLE AS start_after_seconds
FROM queued
