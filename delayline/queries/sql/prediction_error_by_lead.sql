SELECT visit.route_id, ((visit.poll_epoch - guess.poll_epoch) // 60)::INT AS lead_minutes,
       count(*) AS prediction_count,
       avg(guess.delay_seconds::BIGINT - visit.delay_seconds) AS mean_error,
       avg(abs(guess.delay_seconds::BIGINT - visit.delay_seconds)) AS mean_abs_error
FROM {{visits}} visit JOIN {{route_delays}} guess USING (service_date, trip_id, stop_id)
WHERE guess.poll_epoch < visit.poll_epoch
GROUP BY ALL
