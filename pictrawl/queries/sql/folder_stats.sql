WITH {{folders}}
SELECT keyword,
    coalesce(folders.n_files, 0) AS n_files,
    coalesce(folders.image_count, 0) AS image_count,
    coalesce(folders.total_bytes, 0) AS total_bytes,
    round_even(coalesce(folders.total_bytes, 0) / 1048576 * 100, 0) / 100 AS total_size_mb
FROM (SELECT DISTINCT keyword FROM keywords WHERE keyword IS NOT NULL) FULL JOIN folders USING (keyword)
