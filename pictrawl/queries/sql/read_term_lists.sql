WITH texts AS (
    SELECT file_path, regexp_replace(TRY(decode(body)), '^\x{FEFF}', '') AS content
    FROM keyword_files
    WHERE ends_with(file_path, '.txt')
),
lists AS (
    SELECT file_path,
        string_split(regexp_replace(regexp_replace(content, '\r\n?', chr(10), 'g'), '\n$', ''), chr(10)) AS lines
    FROM texts
    WHERE content <> ''
)
SELECT file_path, generate_subscripts(lines, 1) AS row_number, unnest(lines) AS keyword
FROM lists
