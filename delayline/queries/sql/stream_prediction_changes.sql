SELECT *, lag(delay_seconds) OVER (
    PARTITION BY service_date, trip_id, stop_id ORDER BY poll_epoch, msg_id) AS previous_delay
FROM (
    SELECT DISTINCT msg_id, service_date, trip_id, stop_id, poll_epoch, delay_seconds
    FROM {{timed_events}}
    WHERE trip_id IS NOT NULL AND stop_id IS NOT NULL AND delay_seconds IS NOT NULL
)
QUALIFY delay_seconds IS DISTINCT FROM previous_delay
