WITH route_days AS (
    SELECT agency_id, route_id, event_date, day_delay
    FROM {{day_values}} JOIN {{first_routes}} USING (route_id)
)
SELECT agency_id, a.route_id AS route_a, b.route_id AS route_b, count(*) AS day_count,
       CASE WHEN min(a.day_delay) < max(a.day_delay) AND min(b.day_delay) < max(b.day_delay)
            THEN corr(a.day_delay, b.day_delay) END AS correlation
FROM route_days a JOIN route_days b USING (agency_id, event_date)
WHERE a.route_id < b.route_id
GROUP BY agency_id, a.route_id, b.route_id HAVING day_count >= 30
