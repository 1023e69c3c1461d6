WITH planned AS (
    SELECT service_date, route_id, direction_id, stop_id, trip_id, scheduled, observed,
           scheduled - lag(scheduled) OVER (
               PARTITION BY service_date, route_id, direction_id, stop_id
               ORDER BY scheduled, trip_id) AS gap
    FROM {{timed_visits}}
    LEFT JOIN (SELECT trip_id, direction_id FROM {{first_trips}}) USING (trip_id)
    WHERE scheduled IS NOT NULL
), spells AS (
    SELECT *, CASE WHEN gap <= 1800 THEN gap END AS planned,
           count_if(gap IS NULL OR gap > 1800) OVER (
               PARTITION BY service_date, route_id, direction_id, stop_id
               ORDER BY scheduled, trip_id) AS spell
    FROM planned
), gaps AS (
    SELECT *, observed - lag(observed) OVER (
               PARTITION BY service_date, route_id, direction_id, stop_id, spell
               ORDER BY observed, trip_id) AS headway
    FROM spells
)
SELECT service_date, route_id, count(headway) AS headway_count,
       sum(pow(planned, 2)) / nullif(2 * sum(planned), 0) AS planned_wait_seconds,
       sum(pow(headway, 2)) / nullif(2 * sum(headway), 0) AS actual_wait_seconds,
       actual_wait_seconds - planned_wait_seconds AS excess_wait_seconds,
       count(*) FILTER (headway > 7200) AS suspect_gap_count
FROM gaps
GROUP BY service_date, route_id
HAVING headway_count > 0
