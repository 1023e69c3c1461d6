-- Raw event messages with their fields; a mistyped number is null.
WITH objects AS (
    SELECT msg_id, received_at,
           CASE WHEN json_valid(payload) THEN
               CASE WHEN json_type(payload) = 'OBJECT' THEN payload::JSON END
           END AS body
    FROM event_messages
), typed AS (
    SELECT msg_id, received_at, body,
           list_transform(['timestamp', 'delay_seconds'], lambda name:
               CASE WHEN json_type(body, '$.' || name) IN ('BIGINT', 'UBIGINT')
                    THEN try_cast(body ->> name AS BIGINT) END) AS whole,
           list_transform(['latitude', 'longitude', 'bearing', 'speed'], lambda name:
               CASE WHEN json_type(body, '$.' || name) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                    THEN try_cast(body ->> name AS DOUBLE) END) AS reading
    FROM objects
)
SELECT msg_id, received_at, body IS NULL AS is_broken,
       body ->> 'event_type' AS event_type, body ->> 'route_id' AS route_id,
       body ->> 'trip_id' AS trip_id, body ->> 'stop_id' AS stop_id,
       try_cast(whole[2] AS INT) AS delay_seconds,
       reading[1] AS latitude, reading[2] AS longitude, reading[3] AS bearing, reading[4] AS speed,
       CASE WHEN whole[1] >= epoch(DATE '2000-01-01') AND whole[1] < epoch(DATE '2100-01-01')
            THEN whole[1] END AS poll_epoch
FROM typed
