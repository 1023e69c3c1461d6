WITH gaps AS (
    SELECT *, poll_epoch - lag(poll_epoch) OVER (PARTITION BY trip_id ORDER BY poll_epoch) AS gap
    FROM trip_updates WHERE trip_id IS NOT NULL
), numbered AS (
    SELECT *,
           count(*) FILTER (gap > 600) OVER (PARTITION BY trip_id ORDER BY poll_epoch) AS session_no
    FROM gaps
)
SELECT trip_id, min(poll_epoch) AS first_epoch, max(poll_epoch) AS last_epoch,
       count(*) AS event_count, avg(delay_seconds) AS avg_delay_seconds,
       max(delay_seconds) AS max_delay_seconds
FROM numbered
GROUP BY trip_id, session_no
HAVING last_epoch + 600 <= (SELECT max(poll_epoch) - 30 FROM trip_updates)
