WITH reports AS (
    SELECT service_date, trip_id, poll_epoch, avg(delay_seconds) AS delay
    FROM {{timed_events}} WHERE delay_seconds IS NOT NULL
    GROUP BY ALL
), runs AS (
    SELECT service_date, trip_id, block_id, min(poll_epoch) AS first_epoch,
           arg_min(delay, poll_epoch) AS start_delay, arg_max(delay, poll_epoch) AS end_delay
    FROM reports JOIN {{first_trips}} USING (trip_id)
    WHERE block_id IS NOT NULL
    GROUP BY ALL
), linked AS (
    SELECT *, lag(trip_id) OVER duty AS previous_trip_id,
           coalesce(lag(end_delay) OVER duty > 60 AND start_delay > 60, false) AS is_knock_on
    FROM runs
    WINDOW duty AS (PARTITION BY service_date, block_id ORDER BY first_epoch, trip_id)
)
SELECT * EXCLUDE (first_epoch),
       last_value(CASE WHEN NOT is_knock_on THEN trip_id END IGNORE NULLS) OVER (
           PARTITION BY service_date, block_id ORDER BY first_epoch, trip_id) AS origin_trip_id
FROM linked
