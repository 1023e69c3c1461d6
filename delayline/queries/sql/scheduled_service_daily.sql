WITH spans AS (
    SELECT service_date, route_id, trip_id, min(moment) AS starts, max(moment) AS ends
    FROM {{running_trips}}
    LEFT JOIN (SELECT trip_id, unnest(seconds) AS moment FROM {{timed_calls}}) USING (trip_id)
    GROUP BY ALL
)
SELECT service_date, route_id, count(*) AS trip_count,
       coalesce(sum(ends - starts), 0)::BIGINT AS service_seconds, max(under_way) AS peak_vehicles
FROM (
    SELECT *, (
        SELECT count(*) FROM spans other
        WHERE other.service_date = own.service_date
          AND other.route_id IS NOT DISTINCT FROM own.route_id
          AND other.starts <= own.starts AND own.starts < other.ends) AS under_way
    FROM spans own
)
GROUP BY ALL
