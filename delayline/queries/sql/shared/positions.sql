-- Vehicle positions, and whether they have valid coordinates.
SELECT *, coalesce(latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
                   AND (latitude <> 0 OR longitude <> 0), false) AS is_located
FROM vehicle_positions
