template_pages AS (
    SELECT *, unnest(generate_series(first_page, last_page)) AS page FROM request_templates
),
planned AS (
    SELECT row_number, template_id, page::INTEGER AS page, engine, keyword, facet,
        array_to_string([
            CASE piece
                WHEN '{keyword}' THEN keyword
                WHEN '{quoted}' THEN replace(url_encode(keyword), '%2F', '/')
                WHEN '{slug}' THEN replace(keyword, ' ', '_')
                WHEN '{plus}' THEN replace(keyword, ' ', '+')
                WHEN '{page}' THEN page::VARCHAR
                WHEN '{offset}' THEN (offset_base + offset_step * page)::VARCHAR
                ELSE piece
            END
            FOR piece IN regexp_extract_all(url_template, '\{[a-z]+\}|[^{]+|\{')
        ], '') AS url
    FROM template_pages JOIN keywords ON keyword IS NOT NULL
)
