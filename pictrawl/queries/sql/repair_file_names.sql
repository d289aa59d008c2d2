WITH named AS (
    SELECT file_path,
        regexp_replace(replace(string_split(file_path, '/')[-1], '%20', '_'), '[%*~()]', '_', 'g') AS plain,
        if(starts_with(plain, '?'), plain, split_part(plain, '?', 1)) AS stem,
        CASE
            WHEN regexp_matches(stem, '(?s).\.[^.]+$') THEN ''
            WHEN hex(body) LIKE 'FFD8FF%' THEN '.jpeg'
            WHEN hex(body) LIKE '89504E470D0A1A0A%' THEN '.png'
            WHEN hex(body) LIKE '47494638%' THEN '.gif'
            WHEN hex(body) LIKE '424D%' THEN '.bmp'
            WHEN hex(body) LIKE '49492A00%' OR hex(body) LIKE '4D4D002A%' THEN '.tiff'
            WHEN hex(body) LIKE '52494646________57454250%' THEN '.webp'
            ELSE ''
        END AS added,
        regexp_replace(file_path, '[^/]*$', '') || stem || added AS new_path
    FROM image_files
)
SELECT file_path, new_path, new_path <> file_path AS renamed, count(*) OVER (PARTITION BY new_path) AS n_sharing
FROM named
