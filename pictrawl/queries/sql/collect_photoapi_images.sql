WITH {{judged_captures}},
{{judged_downloads}},
{{api_photos}},
first_captures AS (
    SELECT * FROM api_pages
    QUALIFY row_number() OVER (PARTITION BY crawl_id, keyword, page ORDER BY fetched_at, capture_id) = 1
),
reached AS (
    SELECT capture_id FROM first_captures
    WHERE page >= 1 AND json_type(listing) = 'ARRAY'
    QUALIFY row_number() OVER (PARTITION BY crawl_id, keyword ORDER BY page) = page
),
successes AS (
    SELECT keyword, url AS photo_url, n_bytes,
        split_part(regexp_replace(replace(string_split(url, '/')[-1], '%20', '_'), '[%*~()]', '_', 'g'), '?', 1)
            AS stem,
        if(regexp_matches(stem, '(?s).\.[^.]+$'), stem, stem || '.' || format) AS file_name
    FROM judged_downloads
    WHERE ok AND url <> '' AND url NOT LIKE 'data:%'
    QUALIFY row_number() OVER (PARTITION BY keyword, url ORDER BY fetched_at DESC, download_id DESC) = 1
),
kept AS (
    SELECT *
    FROM api_photos JOIN reached USING (capture_id) JOIN successes USING (keyword, photo_url)
    WHERE file_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY crawl_id, keyword ORDER BY page, photo_no) <= 10
)
SELECT replace(keyword, ' ', '_') AS folder, file_name, photo_url AS url, n_bytes
FROM kept
QUALIFY row_number() OVER (
    PARTITION BY folder, file_name ORDER BY fetched_at DESC, capture_id DESC, photo_no DESC
) = 1
