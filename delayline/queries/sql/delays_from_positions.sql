WITH calls AS (
    SELECT timed.line_no, trip_id, stop_id, arrives, stop_lat AS lat_b, stop_lon AS lon_b,
           arrives = min(arrives) OVER (PARTITION BY trip_id) AS is_first
    FROM {{timed_calls}} AS timed JOIN {{first_stops}} USING (stop_id)
    WHERE arrives IS NOT NULL AND is_located
), fixes AS MATERIALIZED (
    SELECT DISTINCT trip_id, poll_epoch, latitude AS lat_a, longitude AS lon_a,
           make_timestamp((poll_epoch - 10800) * 1000000)::DATE AS service_date
    FROM {{positions}} WHERE is_located
), seen AS (
    SELECT *, epoch(service_date)::BIGINT + arrives AS due
    FROM fixes JOIN calls USING (trip_id)
    WHERE {{haversine}} <= 50
    QUALIFY row_number() OVER (
        PARTITION BY trip_id, poll_epoch, lat_a, lon_a ORDER BY abs(due - poll_epoch), line_no) = 1
)
SELECT service_date, line_no, trip_id, stop_id, route_id,
       if(is_first, max(poll_epoch), min(poll_epoch)) AS observed_epoch,
       (observed_epoch - due)::INT AS delay_seconds
FROM seen LEFT JOIN (SELECT trip_id, route_id FROM {{first_trips}}) USING (trip_id)
GROUP BY service_date, line_no, trip_id, stop_id, route_id, is_first, due
