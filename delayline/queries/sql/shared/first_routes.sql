-- The first line of each route.
SELECT * FROM routes WHERE route_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY route_id ORDER BY line_no) = 1
