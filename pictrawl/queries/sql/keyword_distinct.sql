SELECT keyword,
    min(row_number) AS first_row,
    count(*) AS n_rows,
    row_number() OVER (ORDER BY min(row_number)) AS new_row_number
FROM keywords
WHERE keyword IS NOT NULL
GROUP BY keyword
