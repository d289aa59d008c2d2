WITH {{manifests}},
{{judged_downloads}},
states AS (
    SELECT keyword, url, bool_or(ok) AS is_stored FROM judged_downloads GROUP BY keyword, url
)
SELECT keyword, file_name, engine,
    count(url) AS n_listed,
    count(url) FILTER (is_stored) AS n_stored,
    count(url) FILTER (NOT is_stored) AS n_failed,
    count(url) FILTER (is_stored IS NULL) AS n_untried,
    n_stored / nullif(n_listed, 0) AS coverage
FROM manifests
LEFT JOIN listed USING (keyword, file_name, engine)
LEFT JOIN states USING (keyword, url)
WHERE engine IS NOT NULL
GROUP BY keyword, file_name, engine
