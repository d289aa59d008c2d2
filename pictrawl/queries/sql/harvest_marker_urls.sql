WITH {{judged_captures}},
windows AS (
    SELECT keyword,
        [body[greatest(place - 70, 1):place + 5] FOR place IN generate_series(1, length(body))
         IF body[place:place + 5] = '_b.jpg'] AS texts
    FROM judged_captures
    WHERE good AND engine = 'marker'
),
lists AS (
    SELECT keyword,
        list_sort(list_distinct([
            'https://' || string_split(replace(piece, '\', ''), '//')[-1] FOR piece IN flatten(list(texts))
        ])) AS image_urls
    FROM windows
    GROUP BY keyword
)
SELECT keyword, len(image_urls) AS image_count, image_urls
FROM lists
