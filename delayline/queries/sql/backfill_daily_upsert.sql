WITH fresh AS (
    SELECT event_date, route_id, route_short_name, route_long_name,
           avg(avg_delay_seconds) AS avg_delay_seconds
    FROM {{decoded_windows}} LEFT JOIN {{first_routes}} USING (route_id)
    GROUP BY ALL
)
SELECT *, CASE WHEN EXISTS (
    SELECT 1 FROM route_delay_history h
    WHERE h.event_date = fresh.event_date AND h.route_id IS NOT DISTINCT FROM fresh.route_id
) THEN 'updated' ELSE 'inserted' END AS outcome
FROM fresh
UNION ALL BY NAME
SELECT h.* EXCLUDE (written_at), 'kept' AS outcome
FROM route_delay_history h
ANTI JOIN fresh
    ON h.event_date = fresh.event_date AND h.route_id IS NOT DISTINCT FROM fresh.route_id
