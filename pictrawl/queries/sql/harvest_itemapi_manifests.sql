WITH {{judged_captures}},
responses AS (
    SELECT keyword, json_extract(TRY_CAST(body AS JSON), '$.items') AS items
    FROM judged_captures
    WHERE good AND engine = 'itemapi'
),
found AS (
    SELECT keyword,
        json_type(items) IS DISTINCT FROM 'ARRAY' AS is_bad,
        [json_extract_string(link, '$') FOR link IN json_extract(items, '$[*].picUrl') IF json_type(link) = 'VARCHAR']
            AS links
    FROM responses
),
lists AS (
    SELECT keyword,
        list_sort(list_distinct([link FOR link IN flatten(list(links)) IF link <> '' AND link NOT LIKE 'data:%']))
            AS image_urls,
        count(*) FILTER (is_bad) AS bad_pages
    FROM found
    GROUP BY keyword
)
SELECT keyword, len(image_urls) AS image_count, image_urls, bad_pages
FROM lists
