-- One fix per trip and poll, with the metres and seconds since the trip's previous fix.
WITH fixes AS (
    SELECT msg_id, trip_id, poll_epoch, latitude, longitude,
           make_timestamp((poll_epoch - 3 * 3600) * 1000000)::DATE AS service_date
    FROM {{positions}} WHERE trip_id IS NOT NULL AND is_located
    QUALIFY row_number() OVER (PARTITION BY trip_id, poll_epoch ORDER BY msg_id) = 1
), pairs AS (
    SELECT *, poll_epoch - lag(poll_epoch) OVER trip AS seconds,
           service_date = lag(service_date) OVER trip AS same_run,
           lag(latitude) OVER trip AS lat_a, lag(longitude) OVER trip AS lon_a,
           latitude AS lat_b, longitude AS lon_b
    FROM fixes
    WINDOW trip AS (PARTITION BY trip_id ORDER BY poll_epoch)
)
SELECT *, {{haversine}} AS metres FROM pairs
