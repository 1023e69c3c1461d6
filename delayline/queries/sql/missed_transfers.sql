WITH stop_visits AS {{timed_visits}}
SELECT stop_id, a.route_id AS from_route_id, b.route_id AS to_route_id,
       count(*) AS connection_count,
       count(*) FILTER (b.observed < a.observed + 60) AS missed_count
FROM stop_visits a JOIN stop_visits b USING (service_date, stop_id)
WHERE a.route_id <> b.route_id AND b.scheduled - a.scheduled BETWEEN 60 AND 900
GROUP BY ALL
