first_lines AS (
    SELECT keyword, file_name, TRY_CAST(split_part(body, chr(10), 1) AS JSON) AS document
    FROM manifest_files
    QUALIFY row_number() OVER (PARTITION BY keyword, file_name ORDER BY written_at DESC, manifest_id DESC) = 1
),
manifests AS (
    SELECT *,
        nullif(regexp_extract(file_name, '^pic_([^_]+)_', 1), '') AS engine,
        coalesce(list_distinct([
            json_extract_string(entry, '$') FOR entry IN json_extract(document, '$."图片链接列表"[*]')
            IF json_type(entry) = 'VARCHAR' AND json_extract_string(entry, '$') <> ''
        ]), []) AS urls
    FROM first_lines
),
listed AS (
    SELECT keyword, file_name, engine, unnest(urls) AS url FROM manifests
)
