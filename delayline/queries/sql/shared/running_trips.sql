-- Each trip on each date from 4 to 13 March 2024 on which it runs.
SELECT DISTINCT service_date, trip_id, route_id
FROM {{first_trips}}
JOIN calendars USING (service_id)
JOIN (SELECT DATE '2024-03-04' + range::INT AS service_date FROM range(10))
    ON service_date BETWEEN start_date AND end_date
WHERE [monday, tuesday, wednesday, thursday, friday, saturday, sunday][isodow(service_date)] = 1
