SELECT service_date, trip_id, count(*) AS fix_count,
       coalesce(sum(metres) FILTER (same_run), 0) AS distance_m,
       max(poll_epoch) - min(poll_epoch) AS duration_seconds,
       distance_m / nullif(duration_seconds, 0) AS avg_speed
FROM {{fix_steps}}
GROUP BY service_date, trip_id
