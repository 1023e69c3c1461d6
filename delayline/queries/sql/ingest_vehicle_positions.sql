SELECT * FROM {{polled_vehicles}}
