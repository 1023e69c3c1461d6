WITH gaps AS (
    SELECT route_id,
           lag(event_date) OVER (PARTITION BY route_id ORDER BY event_date) + 1 AS gap_start,
           event_date - 1 AS gap_end
    FROM {{day_values}}
    QUALIFY gap_start <= gap_end
)
SELECT *, (gap_end - gap_start + 1)::INT AS missing_days,
       (missing_days - (
           SELECT count(DISTINCT event_date) FROM route_delay_history
           WHERE event_date BETWEEN gap_start AND gap_end))::INT AS empty_days
FROM gaps
