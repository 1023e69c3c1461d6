SELECT p.msg_id AS position_id, u.msg_id AS update_id, p.trip_id, p.poll_epoch AS position_epoch,
       latitude, longitude, stop_id, delay_seconds
FROM vehicle_positions p
JOIN trip_updates u ON p.trip_id = u.trip_id AND p.poll_epoch - u.poll_epoch BETWEEN 0 AND 29
WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND delay_seconds IS NOT NULL
