WITH {{interrupted}}
SELECT *,
    CASE
        WHEN end_row < start_row THEN 'ends_before_start'
        WHEN end_row > (SELECT coalesce(max(row_number), 0) FROM keywords) THEN 'beyond_list'
    END AS range_problem
FROM interrupted
