SELECT service_date, route_id, count(*) AS scheduled_trips, count(seen) AS observed_trips,
       count(seen) / count(*) AS coverage
FROM {{running_trips}}
LEFT JOIN (SELECT DISTINCT service_date, trip_id, true AS seen FROM {{timed_events}})
    USING (service_date, trip_id)
GROUP BY ALL
