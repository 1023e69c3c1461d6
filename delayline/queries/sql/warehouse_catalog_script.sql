SELECT unnest([1, 2, 3, 4, 5]) AS column_no,
       unnest(['route_id', 'route_short_name', 'route_long_name', 'avg_delay_seconds',
               'event_date']) AS column_name,
       unnest(['string', 'string', 'string', 'double', 'date']) AS data_type,
       unnest([false, false, false, false, true]) AS is_partition,
       unnest([count(route_id), count(route_short_name), count(route_long_name),
               count(avg_delay_seconds), count(event_date)]) AS value_count
FROM route_delay_history
