-- Each run over two neighbouring stops that its trip serves once and that both have a visit.
WITH trip_calls AS (
    SELECT *, count(*) OVER (PARTITION BY trip_id, stop_id) = 1 AS only_call
    FROM stop_times WHERE stop_id IS NOT NULL AND stop_sequence IS NOT NULL
), segments AS (
    SELECT trip_id, stop_id AS from_stop_id, lead(stop_id) OVER trip AS to_stop_id
    FROM trip_calls
    WINDOW trip AS (PARTITION BY trip_id ORDER BY stop_sequence, line_no)
    QUALIFY only_call AND lead(only_call) OVER trip
), stop_visits AS {{timed_visits}}
SELECT from_stop_id, to_stop_id, b.delay_seconds::BIGINT - a.delay_seconds AS gain,
       b.scheduled - a.scheduled AS planned, b.observed - a.observed AS taken
FROM segments
JOIN stop_visits a ON a.trip_id = segments.trip_id AND a.stop_id = from_stop_id
JOIN stop_visits b
    ON b.trip_id = segments.trip_id AND b.stop_id = to_stop_id AND b.service_date = a.service_date
