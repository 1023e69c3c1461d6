WITH expected AS (
    SELECT event_date, route_id, avg(avg_delay_seconds) AS wanted
    FROM {{decoded_windows}}
    GROUP BY ALL
), compared AS (
    SELECT coalesce(e.event_date, h.event_date) AS compared_date,
           coalesce(e.route_id, h.route_id) AS route,
           max(abs(avg_delay_seconds - wanted)) AS drift,
           CASE WHEN count(h.event_date) = 0 THEN 'missing'
                WHEN count(e.event_date) = 0 THEN 'extra'
                WHEN bool_or((wanted IS NULL) <> (avg_delay_seconds IS NULL)) OR drift > 0.001
                    THEN 'stale'
                ELSE 'matching' END AS state
    FROM expected e
    FULL JOIN route_delay_history h
        ON e.event_date = h.event_date AND e.route_id IS NOT DISTINCT FROM h.route_id
    GROUP BY compared_date, route
)
SELECT compared_date AS event_date, count(*) FILTER (state = 'matching') AS matching_routes,
       count(*) FILTER (state = 'stale') AS stale_routes,
       count(*) FILTER (state = 'missing') AS missing_routes,
       count(*) FILTER (state = 'extra') AS extra_routes, max(drift) AS max_drift_seconds
FROM compared
WHERE compared_date IN (SELECT event_date FROM expected)
GROUP BY ALL
