WITH calls AS (
    SELECT line_no, trip_id, stop_id, arrives,
           row_number() OVER (PARTITION BY trip_id ORDER BY stop_sequence, line_no) AS call_no
    FROM {{timed_calls}}
    WHERE stop_id IS NOT NULL AND stop_sequence IS NOT NULL AND arrives IS NOT NULL
), reported AS (
    SELECT trip_id, poll_epoch, stop_id, arg_max(delay_seconds, msg_id) AS own_delay,
           (poll_epoch - 10800) // 86400 * 86400 AS midnight
    FROM trip_updates WHERE delay_seconds IS NOT NULL
    GROUP BY trip_id, poll_epoch, stop_id
), placed AS (
    SELECT trip_id, poll_epoch, midnight, call_no, own_delay
    FROM reported JOIN calls USING (trip_id, stop_id)
    QUALIFY row_number() OVER (
        PARTITION BY trip_id, poll_epoch, stop_id
        ORDER BY abs(midnight + arrives + own_delay - poll_epoch), call_no) = 1
)
SELECT trip_id, poll_epoch, line_no, stop_id,
       last_value(own_delay IGNORE NULLS) OVER (
           PARTITION BY trip_id, poll_epoch ORDER BY call_no) AS delay_seconds,
       own_delay IS NOT NULL AS is_reported,
       midnight + arrives + delay_seconds AS expected_epoch
FROM (SELECT DISTINCT trip_id, poll_epoch, midnight FROM placed)
JOIN calls USING (trip_id)
LEFT JOIN placed USING (trip_id, poll_epoch, midnight, call_no)
QUALIFY delay_seconds IS NOT NULL
