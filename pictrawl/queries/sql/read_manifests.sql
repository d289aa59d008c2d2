WITH {{manifests}},
counted AS (
    SELECT *,
        CASE WHEN json_type(document, '$."图片数量"') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(document ->> '$."图片数量"' AS BIGINT) END AS stated_count,
        CASE WHEN json_type(document, '$."图片链接列表"') = 'ARRAY'
            THEN json_array_length(document, '$."图片链接列表"')::BIGINT END AS n_entries
    FROM manifests
)
SELECT keyword, file_name, engine,
    CASE
        WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
        WHEN n_entries IS NULL THEN 'no_list'
        WHEN stated_count IS DISTINCT FROM n_entries THEN 'wrong_count'
        ELSE 'ok'
    END AS verdict,
    stated_count, n_entries, len(urls) AS n_urls
FROM counted
