WITH {{planned}}
SELECT *
FROM planned
WHERE engine IN ('anchor', 'itemapi', 'listapi', 'scroll', 'redirect', 'grid', 'marker')
