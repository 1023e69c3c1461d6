-- The last prediction for each trip, stop and service date.
SELECT * FROM {{route_delays}} WHERE trip_id IS NOT NULL AND stop_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY service_date, trip_id, stop_id ORDER BY poll_epoch DESC, msg_id DESC) = 1
