SELECT floor(latitude * 100)::INT AS cell_lat, floor(longitude * 100)::INT AS cell_lon,
       hour(make_timestamp(poll_epoch * 1000000))::INT AS hour_of_day, count(*) AS position_count,
       avg(speed) AS avg_speed, median(speed) AS median_speed
FROM {{positions}}
WHERE is_located AND speed BETWEEN 0 AND 50
GROUP BY ALL
