SELECT event_type, route_id, trip_id, stop_id, delay_seconds, latitude, longitude, bearing, speed,
       poll_epoch
FROM (
    SELECT * FROM {{polled_stops}}
    UNION ALL BY NAME
    SELECT * EXCLUDE (latitude, longitude, bearing, speed),
           -- JSON has no number for NaN or infinity.
           CASE WHEN isfinite(latitude) THEN latitude END AS latitude,
           CASE WHEN isfinite(longitude) THEN longitude END AS longitude,
           CASE WHEN isfinite(bearing) THEN bearing END AS bearing,
           CASE WHEN isfinite(speed) THEN speed END AS speed
    FROM {{polled_vehicles}}
)
