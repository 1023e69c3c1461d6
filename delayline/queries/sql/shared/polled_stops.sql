-- One event per predicted stop.
SELECT poll_id, 'trip_update' AS event_type, route_id, trip_id, nullif(stop.stop_id, '') AS stop_id,
       coalesce(nullif(stop.arrival.delay, 0), nullif(stop.departure.delay, 0)) AS delay_seconds,
       poll_epoch
FROM (
    SELECT *, unnest(CASE WHEN len(updates) > 0 THEN updates ELSE [NULL] END) AS stop
    FROM {{polled_trips}}
)
