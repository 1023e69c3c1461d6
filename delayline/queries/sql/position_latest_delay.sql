WITH reports AS (
    SELECT trip_id, poll_epoch AS report_epoch, avg(delay_seconds) AS avg_delay_seconds
    FROM trip_updates WHERE delay_seconds IS NOT NULL
    GROUP BY ALL
)
SELECT msg_id, p.trip_id, poll_epoch, report_epoch, avg_delay_seconds
FROM vehicle_positions p
LEFT JOIN reports r ON p.trip_id = r.trip_id AND poll_epoch - report_epoch BETWEEN 0 AND 300
QUALIFY row_number() OVER (PARTITION BY msg_id ORDER BY report_epoch DESC) = 1
