-- What the nightly job computes, for every date.
SELECT event_date, route_id, route_short_name, route_long_name,
       avg(avg_delay_seconds) AS avg_delay_seconds
FROM {{decoded_windows}} LEFT JOIN routes USING (route_id)
GROUP BY ALL
