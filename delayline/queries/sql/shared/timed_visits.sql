-- Visits with their scheduled and observed seconds from midnight.
SELECT *, scheduled + delay_seconds AS observed
FROM {{visits}}
LEFT JOIN (
    SELECT trip_id, stop_id, max(arrives)::BIGINT AS scheduled FROM {{timed_calls}} GROUP BY ALL
) USING (trip_id, stop_id)
