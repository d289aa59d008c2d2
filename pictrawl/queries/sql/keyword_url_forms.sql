SELECT row_number, keyword,
    replace(url_encode(keyword), '%2F', '/') AS quoted,
    replace(regexp_replace(keyword, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g'), ' ', '%20')
        AS spaced,
    replace(keyword, ' ', '_') AS slug,
    replace(keyword, ' ', '+') AS plus,
    'downloads/' || keyword AS folder_path,
    'downloads/' || keyword || '_failed' AS failed_path
FROM keywords
