-- Each visit with the observed and the planned gap to the vehicle ahead of it.
SELECT service_date, route_id, direction_id, stop_id,
       observed - lag(observed) OVER passing AS headway,
       abs(scheduled - lag(scheduled) OVER passing) AS planned
FROM {{timed_visits}}
LEFT JOIN (SELECT trip_id, direction_id FROM {{first_trips}}) USING (trip_id)
WHERE scheduled IS NOT NULL
WINDOW passing AS (
    PARTITION BY service_date, route_id, direction_id, stop_id ORDER BY observed, trip_id)
QUALIFY planned BETWEEN 1 AND 1800
