-- The first line of each stop, and whether it has valid coordinates.
SELECT *, coalesce(stop_lat BETWEEN -90 AND 90 AND stop_lon BETWEEN -180 AND 180
                   AND (stop_lat <> 0 OR stop_lon <> 0), false) AS is_located
FROM stops WHERE stop_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY stop_id ORDER BY line_no) = 1
