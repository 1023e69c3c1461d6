-- Where a stream's watermark stands after all trip updates.
SELECT make_timestamp((max(poll_epoch) - 30) * 1000000) FROM trip_updates
