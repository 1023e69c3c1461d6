SELECT DISTINCT event_type, route_id, trip_id, stop_id, delay_seconds, poll_epoch FROM trip_updates
