judged_downloads AS (
    SELECT DISTINCT *,
        coalesce(status = 200 AND body IS NOT NULL, false) AS ok,
        octet_length(body) AS n_bytes,
        lower(regexp_extract(url, '://([^/?#]*)', 1)) AS host,
        CASE
            WHEN hex(body) LIKE 'FFD8FF%' THEN 'jpeg'
            WHEN hex(body) LIKE '89504E470D0A1A0A%' THEN 'png'
            WHEN hex(body) LIKE '47494638%' THEN 'gif'
            WHEN hex(body) LIKE '424D%' THEN 'bmp'
            WHEN hex(body) LIKE '49492A00%' OR hex(body) LIKE '4D4D002A%' THEN 'tiff'
            WHEN hex(body) LIKE '52494646________57454250%' THEN 'webp'
        END AS format
    FROM downloads
)
