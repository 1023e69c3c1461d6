SELECT event_date, h.route_id,
       coalesce(h.route_short_name, r.route_short_name) AS route_short_name,
       coalesce(h.route_long_name, r.route_long_name) AS route_long_name,
       avg_delay_seconds,
       coalesce(r.route_short_name, r.route_long_name) IS NOT NULL AS was_filled
FROM route_delay_history h
LEFT JOIN {{first_routes}} r
    ON h.route_id = r.route_id AND h.route_short_name IS NULL AND h.route_long_name IS NULL
