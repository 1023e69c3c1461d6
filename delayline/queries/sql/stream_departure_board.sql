SELECT stop_id, trip_id, route_id, delay_seconds, poll_epoch
FROM trip_updates
WHERE stop_id IS NOT NULL AND trip_id IS NOT NULL AND delay_seconds IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY stop_id, trip_id ORDER BY poll_epoch DESC, msg_id DESC) = 1
