SELECT floor(stop_lat * 100)::INT AS cell_lat, floor(stop_lon * 100)::INT AS cell_lon, hour_of_day,
       count(*) AS event_count, count(DISTINCT stop_id) AS stop_count,
       avg(delay_seconds) AS avg_delay_seconds
FROM {{timed_events}} JOIN {{first_stops}} USING (stop_id)
WHERE delay_seconds IS NOT NULL AND is_located
GROUP BY ALL
