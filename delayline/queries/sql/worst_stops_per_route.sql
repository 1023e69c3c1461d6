SELECT route_id,
       row_number() OVER (PARTITION BY route_id ORDER BY avg_delay_seconds DESC, stop_id)::INT
           AS stop_rank,
       stop_id, stop_name, event_count, avg_delay_seconds
FROM (
    SELECT route_id, stop_id, count(*) AS event_count,
           avg(delay_seconds::DOUBLE) AS avg_delay_seconds
    FROM {{route_delays}} WHERE stop_id IS NOT NULL
    GROUP BY ALL
)
LEFT JOIN {{first_stops}} USING (stop_id)
QUALIFY stop_rank <= 5
