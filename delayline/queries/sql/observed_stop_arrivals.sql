SELECT service_date, trip_id, stop_id, route_id, delay_seconds,
       service_date + to_seconds(scheduled) AS scheduled_at,
       service_date + to_seconds(observed) AS observed_at
FROM {{timed_visits}}
