WITH clock AS (
    SELECT TIMESTAMP '2024-03-13 18:00:00' AS now
), polls AS (
    SELECT *, make_timestamp(poll_epoch * 1000000) AS polled FROM feed_polls
), usable AS (
    SELECT 'feeds' AS stage, feed_id, feed_type, polled AS reaches
    FROM polls WHERE entity IS NOT NULL AND polled >= (FROM clock) - INTERVAL 1 HOUR
    UNION ALL
    SELECT 'event_topic', NULL, NULL, make_timestamp(poll_epoch * 1000000) FROM {{decoded_events}}
    WHERE received_at BETWEEN (FROM clock) - INTERVAL 1 HOUR AND (FROM clock)
    UNION ALL
    SELECT 'minute_topic', NULL, NULL, date_trunc('second', window_start) + INTERVAL 1 MINUTE
    FROM {{decoded_windows}}
    WHERE received_at BETWEEN (FROM clock) - INTERVAL 1 HOUR AND (FROM clock)
    UNION ALL
    SELECT 'warehouse', NULL, NULL, (event_date + 1)::TIMESTAMP
    FROM route_delay_history WHERE event_date >= (FROM clock)::DATE - 3
), checks (stage, feed_id, feed_type, max_lag) AS (
    SELECT DISTINCT 'feeds', feed_id, feed_type, 120
    FROM polls WHERE polled BETWEEN (FROM clock) - INTERVAL 3 DAY AND (FROM clock)
    UNION ALL
    VALUES ('feeds', NULL, NULL, 120), ('event_topic', NULL, NULL, 180),
           ('minute_topic', NULL, NULL, 300), ('warehouse', NULL, NULL, 93600)
)
SELECT checks.stage, checks.feed_id, checks.feed_type, count(reaches) AS row_count,
       max(reaches) AS current_to, date_diff('second', max(reaches), (FROM clock)) AS lag_seconds,
       coalesce(max(reaches) + to_seconds(max_lag) >= (FROM clock), false) AS is_healthy
FROM checks
LEFT JOIN (FROM usable WHERE reaches <= (FROM clock)) AS seen
       ON seen.stage = checks.stage
      AND (checks.feed_id IS NULL
           OR seen.feed_id = checks.feed_id AND seen.feed_type = checks.feed_type)
GROUP BY checks.stage, checks.feed_id, checks.feed_type, max_lag
