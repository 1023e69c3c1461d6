SELECT route_id, count(*) AS day_count,
       regr_slope(day_delay, event_date - DATE '2024-03-05') AS slope_per_day,
       regr_intercept(day_delay, event_date - DATE '2024-03-05') AS fitted_delay
FROM {{day_values}}
GROUP BY ALL HAVING day_count >= 2
