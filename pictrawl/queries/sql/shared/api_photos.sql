api_pages AS (
    SELECT *, json_extract(TRY_CAST(body AS JSON), '$.photos.photo') AS listing
    FROM judged_captures
    WHERE good AND engine = 'photoapi'
),
api_entries AS (
    SELECT *,
        unnest(json_extract(listing, '$[*]')) AS photo,
        generate_subscripts(json_extract(listing, '$[*]'), 1) AS photo_no
    FROM api_pages
),
api_photos AS (
    SELECT *,
        '://farm' || (photo ->> 'farm') || '.photoapi.example/' || (photo ->> 'server') || '/'
            || (photo ->> 'id') || '_' || (photo ->> 'secret') AS address,
        coalesce(photo ->> 'url_o', 'https' || address || '_b.jpg') AS photo_url
    FROM api_entries
)
