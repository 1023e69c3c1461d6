-- Minute delay messages whose start is readable, in UTC.
WITH objects AS (
    SELECT msg_id, received_at,
           CASE WHEN json_valid(payload) THEN
               CASE WHEN json_type(payload) = 'OBJECT' THEN payload::JSON END
           END AS body
    FROM delay_messages
), fields AS (
    SELECT msg_id, received_at, body ->> 'route_id' AS route_id,
           CASE WHEN json_type(body, '$.avg_delay_seconds') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN try_cast(body ->> 'avg_delay_seconds' AS DOUBLE) END AS avg_delay_seconds,
           regexp_extract(
               body ->> 'window_start',
               '^(\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d+)?)(?:Z|([+-])(\d\d):(\d\d))?$',
               ['clock', 'sign', 'hours', 'minutes']) AS start
    FROM objects
)
SELECT msg_id, received_at, route_id, avg_delay_seconds,
       try_cast(start.clock AS TIMESTAMP)
           - to_minutes(coalesce(try_cast(start.sign || start.hours AS INT) * 60
                                 + try_cast(start.sign || start.minutes AS INT), 0))
           AS window_start,
       window_start::DATE AS event_date
FROM fields
WHERE window_start IS NOT NULL
