-- Trip updates with the calendar of their poll.
SELECT *, make_timestamp(poll_epoch * 1000000) AS event_time,
       event_time::DATE AS event_date, hour(event_time)::INT AS hour_of_day,
       date_trunc('minute', event_time) AS minute_start,
       (event_time - INTERVAL 3 HOUR)::DATE AS service_date
FROM trip_updates
