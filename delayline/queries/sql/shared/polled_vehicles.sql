-- One event per polled vehicle.
WITH vehicles AS (
    SELECT poll_id, poll_epoch, member.vehicle.trip AS trip, member.vehicle.position AS place
    FROM (SELECT *, unnest(entity) AS member FROM feed_polls WHERE feed_type = 'vehicle_positions')
    WHERE member.vehicle IS NOT NULL
)
SELECT poll_id, 'vehicle_position' AS event_type,
       nullif(trip.route_id, '') AS route_id, nullif(trip.trip_id, '') AS trip_id,
       CASE WHEN place IS NOT NULL THEN coalesce(place.latitude::DOUBLE, 0) END AS latitude,
       CASE WHEN place IS NOT NULL THEN coalesce(place.longitude::DOUBLE, 0) END AS longitude,
       CASE WHEN place IS NOT NULL THEN coalesce(place.bearing::DOUBLE, 0) END AS bearing,
       CASE WHEN place IS NOT NULL THEN coalesce(place.speed::DOUBLE, 0) END AS speed,
       poll_epoch
FROM vehicles
