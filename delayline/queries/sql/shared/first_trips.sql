-- The first line of each trip.
SELECT * FROM trips WHERE trip_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY line_no) = 1
