SELECT service_date, route_id, count(*) AS visit_count, count(DISTINCT trip_id) AS trip_count,
       avg((delay_seconds <= 60)::INT) AS on_time_rate, avg(delay_seconds) AS avg_delay_seconds
FROM {{visits}}
GROUP BY ALL
