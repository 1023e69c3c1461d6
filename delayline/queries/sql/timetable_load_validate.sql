WITH keyed AS (
    SELECT 'routes' AS table_name, line_no, route_id AS id, 0 AS place FROM routes
    UNION ALL SELECT 'stops', line_no, stop_id, 0 FROM stops
    UNION ALL SELECT 'trips', line_no, trip_id, 0 FROM trips
    UNION ALL SELECT 'calendars', line_no, service_id, 0 FROM calendars
    UNION ALL SELECT 'stop_times', line_no, trip_id, stop_sequence FROM stop_times
)
SELECT table_name, line_no, 'missing_key' AS problem FROM keyed WHERE id IS NULL OR place IS NULL
UNION ALL
SELECT table_name, line_no, 'repeated_key' FROM keyed WHERE id IS NOT NULL AND place IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY table_name, id, place ORDER BY line_no) > 1
UNION ALL
SELECT 'trips', line_no, 'unknown_route' FROM trips ANTI JOIN routes USING (route_id)
UNION ALL
SELECT 'trips', line_no, 'unknown_service' FROM trips ANTI JOIN calendars USING (service_id)
UNION ALL
SELECT 'stop_times', line_no, 'unknown_trip' FROM stop_times ANTI JOIN trips USING (trip_id)
UNION ALL
SELECT 'stop_times', line_no, 'unknown_stop' FROM stop_times ANTI JOIN stops USING (stop_id)
UNION ALL
SELECT 'stops', line_no, 'bad_coordinates' FROM stops
WHERE (stop_lat BETWEEN -90 AND 90 AND stop_lon BETWEEN -180 AND 180
       AND (stop_lat <> 0 OR stop_lon <> 0)) IS NOT TRUE
UNION ALL
SELECT 'stop_times', line_no, 'bad_time' FROM {{timed_calls}}
WHERE (arrival_time IS NOT NULL AND arrives IS NULL)
   OR (departure_time IS NOT NULL AND departs IS NULL)
