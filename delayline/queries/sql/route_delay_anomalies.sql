WITH route_days AS {{day_values}}
SELECT own.route_id, own.event_date, own.day_delay, count(*) AS baseline_days,
       avg(earlier.day_delay) AS baseline_mean, stddev_samp(earlier.day_delay) AS baseline_stddev,
       (own.day_delay - baseline_mean) / baseline_stddev AS z_score
FROM route_days own
JOIN route_days earlier
    ON own.route_id = earlier.route_id AND own.event_date - earlier.event_date BETWEEN 1 AND 30
GROUP BY own.route_id, own.event_date, own.day_delay
HAVING baseline_days >= 10 AND baseline_stddev > 0.001 AND abs(z_score) > 3
