SELECT event_date, route_id, route_short_name, route_long_name, avg_delay_seconds,
       count(*) OVER (PARTITION BY event_date, route_id) - 1 AS rows_removed
FROM route_delay_history
QUALIFY row_number() OVER (
    PARTITION BY event_date, route_id
    ORDER BY written_at DESC, avg_delay_seconds DESC NULLS LAST,
             route_short_name DESC NULLS LAST, route_long_name DESC NULLS LAST) = 1
