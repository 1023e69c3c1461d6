WITH polls AS (
    SELECT *, count(entity) OVER feed AS successes, row_number() OVER feed AS place,
           lead(poll_epoch) OVER feed AS next_epoch
    FROM feed_polls
    WINDOW feed AS (PARTITION BY feed_id, feed_type ORDER BY poll_epoch, poll_id)
)
SELECT feed_id, feed_type, arg_min(poll_id, place) AS first_poll_id, min(poll_epoch) AS first_epoch,
       max(poll_epoch) AS last_epoch, count(*) AS failed_polls,
       arg_max_null(next_epoch, place) AS recovered_epoch
FROM polls
WHERE entity IS NULL
GROUP BY feed_id, feed_type, successes
