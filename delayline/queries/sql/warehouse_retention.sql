SELECT 'daily' AS tier, event_date AS period_start, route_id, avg_delay_seconds,
       1::BIGINT AS row_count, (avg_delay_seconds IS NOT NULL)::BIGINT AS value_count
FROM route_delay_history WHERE event_date >= DATE '2024-03-05' - 90
UNION ALL
SELECT 'monthly', date_trunc('month', event_date)::DATE, route_id, avg(avg_delay_seconds),
       count(*), count(avg_delay_seconds)
FROM route_delay_history WHERE event_date < DATE '2024-03-05' - 90
GROUP BY ALL
