WITH messages AS (
    SELECT *, make_timestamp(poll_epoch * 1000000) AS event_time,
           CASE WHEN is_broken THEN 'broken'
                WHEN poll_epoch IS NULL THEN 'bad_timestamp'
                WHEN event_type IN ('trip_update', 'vehicle_position') THEN event_type
                ELSE 'unknown_type' END AS outcome
    FROM {{decoded_events}}
)
SELECT msg_id, outcome, event_time, route_id, trip_id, stop_id, delay_seconds
FROM messages WHERE outcome = 'trip_update'
UNION ALL BY NAME
SELECT msg_id, outcome, event_time, route_id, trip_id, latitude, longitude, bearing, speed
FROM messages WHERE outcome = 'vehicle_position'
UNION ALL BY NAME
SELECT msg_id, outcome FROM messages WHERE outcome NOT IN ('trip_update', 'vehicle_position')
