WITH points AS (
    SELECT DISTINCT msg_id, latitude AS lat_a, longitude AS lon_a
    FROM {{positions}} WHERE is_located
), sites AS (
    SELECT stop_id, stop_lat AS lat_b, stop_lon AS lon_b
    FROM {{first_stops}} WHERE is_located AND coalesce(location_type, 0) = 0
), nearest AS (
    -- 200 m are less than 0.002 degrees of latitude.
    SELECT msg_id, stop_id, {{haversine}} AS distance_m
    FROM points JOIN sites ON lat_b BETWEEN lat_a - 0.002 AND lat_a + 0.002
    WHERE distance_m <= 200
    QUALIFY row_number() OVER (PARTITION BY msg_id ORDER BY distance_m, stop_id) = 1
)
SELECT msg_id, stop_id, distance_m FROM points LEFT JOIN nearest USING (msg_id)
