WITH {{judged_log}}
SELECT engine,
    coalesce(reason, 'Done') AS reason,
    count(*) AS n_rows,
    count(*) / sum(count(*)) OVER (PARTITION BY engine) AS share,
    coalesce(sum(minimum - image_count) FILTER (image_count < minimum), 0)::BIGINT AS missing_images
FROM judged_log
GROUP BY engine, reason
