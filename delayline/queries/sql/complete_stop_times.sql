WITH numbered AS (
    SELECT *, coalesce(arrives, departs) AS given,
           row_number() OVER (PARTITION BY trip_id ORDER BY stop_sequence, line_no) AS place
    FROM {{timed_calls}} WHERE trip_id IS NOT NULL AND stop_sequence IS NOT NULL
), timed AS (
    SELECT trip_id, place, given FROM numbered WHERE given IS NOT NULL
)
SELECT line_no, own.trip_id, stop_id, stop_sequence,
       coalesce(own.given,
                a.given + floor((b.given - a.given) * (own.place - a.place) / (b.place - a.place))
       )::INT AS arrival_seconds,
       CASE WHEN own.given IS NOT NULL THEN 'given'
            WHEN a.given + b.given IS NOT NULL THEN 'interpolated'
            ELSE 'unknown' END AS time_source
FROM numbered own
ASOF LEFT JOIN timed a ON own.trip_id = a.trip_id AND own.place > a.place
ASOF LEFT JOIN timed b ON own.trip_id = b.trip_id AND own.place < b.place
