WITH {{judged_captures}},
{{api_photos}}
SELECT capture_id, photo_no::INTEGER AS photo_no, keyword, page,
    photo ->> 'id' AS photo_id,
    photo ->> 'title' AS title,
    (photo ->> 'url_o') IS NOT NULL AS is_original,
    photo_url AS url,
    'http' || address || '.jpg' AS small_url
FROM api_photos
