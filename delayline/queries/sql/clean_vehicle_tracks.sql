WITH judged AS (
    SELECT msg_id, true AS is_fix,
           metres / seconds > 50
               AND lead(metres / seconds) OVER (PARTITION BY trip_id ORDER BY poll_epoch) > 50
               AS is_spike
    FROM {{fix_steps}}
)
SELECT DISTINCT msg_id, trip_id, poll_epoch,
       CASE WHEN trip_id IS NULL THEN 'no_trip'
            WHEN NOT is_located THEN 'bad_position'
            WHEN is_fix IS NULL THEN 'repeat'
            WHEN is_spike THEN 'spike'
            ELSE 'ok' END AS verdict
FROM {{positions}} LEFT JOIN judged USING (msg_id)
