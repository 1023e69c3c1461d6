WITH named AS (
    SELECT unnest(['route', 'trip', 'stop']) AS id_kind,
           unnest([route_id, trip_id, stop_id]) AS id_value, poll_epoch
    FROM trip_updates
), ids AS (
    SELECT id_kind, id_value, false AS is_listed FROM named
    UNION SELECT 'route', route_id, true FROM routes
    UNION SELECT 'trip', trip_id, true FROM trips
    UNION SELECT 'stop', stop_id, true FROM stops
), unlisted AS (
    SELECT id_kind, id_value, min(id_value) FILTER (is_listed) OVER (
        PARTITION BY id_kind, translate(
            trim(id_value, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    ) AS suggested_id
    FROM ids
    QUALIFY NOT bool_or(is_listed) OVER (PARTITION BY id_kind, id_value)
)
SELECT id_kind, id_value, count(*) AS event_count, min(poll_epoch) AS first_epoch,
       max(poll_epoch) AS last_epoch, suggested_id
FROM named JOIN unlisted USING (id_kind, id_value)
GROUP BY ALL
