SELECT month_start,
       ['mode', 'agency', 'network'][1 + grouping(agency_id) + grouping(route_type)] AS grain,
       agency_id, route_type, count(*) AS row_count, avg(delay) AS avg_delay_seconds,
       count(*) FILTER (delay <= 60) / count(*) AS on_time_rate
FROM (
    SELECT date_trunc('month', event_date)::DATE AS month_start, agency_id, route_type,
           avg_delay_seconds AS delay
    FROM route_delay_history LEFT JOIN {{first_routes}} USING (route_id)
)
GROUP BY month_start, ROLLUP (agency_id, route_type)
