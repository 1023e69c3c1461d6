SELECT route_id, direction_id, stop_id, count(*) AS pair_count,
       count(*) FILTER (4 * headway < planned) AS bunched_count,
       avg(headway) AS avg_headway, avg(planned) AS avg_planned_headway
FROM {{successive_passes}}
GROUP BY ALL
