-- The events that say how late a route is.
SELECT * FROM {{timed_events}} WHERE route_id IS NOT NULL AND delay_seconds IS NOT NULL
