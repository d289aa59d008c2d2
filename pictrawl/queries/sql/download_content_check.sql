WITH {{judged_downloads}},
files AS (
    SELECT host, n_bytes,
        if(lower(split_part(string_split(url, '/')[-1], '?', 1)) LIKE '%.png', 'png', 'jpeg') AS named_as,
        coalesce(format, CASE WHEN n_bytes = 0 THEN 'empty' WHEN hex(body) LIKE '3C%' THEN 'html' ELSE 'other' END)
            AS found
    FROM judged_downloads
    WHERE ok
)
SELECT host, named_as, found,
    count(*) AS n_files,
    sum(n_bytes)::BIGINT AS total_bytes,
    named_as <> found AS mismatch
FROM files
GROUP BY host, named_as, found
