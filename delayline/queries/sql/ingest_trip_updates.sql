SELECT * FROM {{polled_stops}}
