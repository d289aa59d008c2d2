WITH {{judged_log}},
runs (engine, retry) AS (
    VALUES ('thumb', true), ('thumb', false), ('figure', true), ('figure', false),
        ('photoapi', true), ('photoapi', false)
),
reruns AS (
    SELECT engine, retry, row_number, keyword, reason
    FROM runs JOIN judged_log USING (engine)
    WHERE retry AND reason IS NOT NULL
),
chosen AS (
    SELECT * FROM reruns
    UNION ALL
    SELECT engine, retry, row_number, keyword, NULL
    FROM runs ANTI JOIN reruns USING (engine, retry) JOIN keywords ON keywords.keyword IS NOT NULL
)
SELECT *, row_number() OVER (PARTITION BY engine, retry ORDER BY row_number, keyword) AS queue_position
FROM chosen
