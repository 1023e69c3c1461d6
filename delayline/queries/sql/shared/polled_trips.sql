-- The trip updates in polled trip-update feeds.
SELECT poll_id, poll_epoch, nullif(member.trip_update.trip.route_id, '') AS route_id,
       nullif(member.trip_update.trip.trip_id, '') AS trip_id,
       member.trip_update.stop_time_update AS updates
FROM (SELECT *, unnest(entity) AS member FROM feed_polls WHERE feed_type = 'trip_updates')
WHERE member.trip_update IS NOT NULL
