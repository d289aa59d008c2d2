WITH {{planned}}
SELECT *
FROM planned
WHERE engine IN ('caption', 'gallery', 'thumb', 'figure') OR (engine = 'photoapi' AND page <= ceil(5000 / 500))
