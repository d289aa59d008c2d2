folders AS (
    SELECT keyword,
        count(*) AS n_files,
        count(*) FILTER (regexp_matches(lower(file_path), '[^/]\.(jpg|jpeg|png)$')) AS image_count,
        sum(octet_length(body))::BIGINT AS total_bytes,
        max(modified_at) AS last_modified_at
    FROM image_files
    GROUP BY keyword
)
