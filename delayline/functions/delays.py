"""Column expressions for stop delays and on-time performance."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ON_TIME_SECONDS = 60


def stop_delay(update: Column, keep_zero: bool = False) -> Column:
    """Return a stop time update's arrival delay, falling back to its departure delay.

    Many feeds use 0 for "unknown", so 0 is treated as null by default. This also excludes stops
    that were exactly on time from all averages; set ``keep_zero`` to include them.
    """
    delays = [update["arrival"]["delay"], update["departure"]["delay"]]
    return F.coalesce(
        *(delay if keep_zero else F.nullif(delay, F.lit(0)) for delay in delays)
    )


def on_time_rate(delay: Column, threshold: float = ON_TIME_SECONDS) -> Column:
    """Aggregate to the fraction of rows with ``delay <= threshold``. Null delays count as late."""
    return F.avg(F.when(delay <= threshold, 1).otherwise(0))
