WITH polls AS (
    SELECT *, lag(entity IGNORE NULLS) OVER (
        PARTITION BY feed_id, feed_type ORDER BY poll_epoch, poll_id) AS previous
    FROM feed_polls
)
SELECT feed_id, feed_type, make_timestamp(poll_epoch * 1000000)::DATE AS poll_date,
       count(*) AS poll_count, count(*) FILTER (entity IS NULL) AS failed_count,
       count(*) FILTER (len(entity) = 0) AS empty_count,
       count(*) FILTER (len(entity) > 0 AND entity IS NOT DISTINCT FROM previous) AS frozen_count,
       max(poll_epoch - feed_epoch) AS max_age_seconds
FROM polls
GROUP BY ALL
