WITH arrivals AS (
    SELECT *, minute_start + INTERVAL 1 MINUTE AS window_end,
           epoch(received_at) < epoch(TIMESTAMP '2024-03-08 23:57:30') AS in_first_run,
           max(event_time) FILTER (in_first_run) OVER () - INTERVAL 30 SECOND AS first_watermark
    FROM {{timed_events}}
)
SELECT minute_start AS window_start, window_end, route_id,
       avg(delay_seconds) AS avg_delay_seconds, count(*) AS event_count,
       CASE WHEN window_end <= first_watermark THEN 1 ELSE 2 END AS run_no
FROM arrivals
WHERE route_id IS NOT NULL AND delay_seconds IS NOT NULL AND (in_first_run OR run_no = 2)
  AND window_end <= {{final_watermark}}
GROUP BY ALL
