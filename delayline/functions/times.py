"""Date and timestamp helpers that are independent of the session time zone."""

from datetime import UTC, date, datetime, time, timedelta
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Trips that run past midnight belong to the day on which service began.
SERVICE_DAY_START = 3 * HOUR

# Event times outside the years 2000 to 2099 indicate a bad clock or the wrong epoch unit.
_MIN_EPOCH = int(datetime(2000, 1, 1, tzinfo=UTC).timestamp())
_END_EPOCH = int(datetime(2100, 1, 1, tzinfo=UTC).timestamp())

_ISO_MINUTE = r"\d{4}-\d\d-\d\d[ T]\d\d:\d\d"
_ISO_ZONE = r"Z|[+-]\d\d(?::?\d\d)?"
_ISO_COMPLETE = rf"^{_ISO_MINUTE}:\d\d(?:\.\d+)?(?:{_ISO_ZONE})\z"
_ISO_PARTS = rf"^({_ISO_MINUTE})(:\d\d(?:[.,]\d+)?)?({_ISO_ZONE})?\z"
_TIMETABLE_TIME = r"^\d\d?:[0-5]\d:[0-5]\d\z"

EpochUnit = Literal["s", "ms"]


def utc_today() -> date:
    """Return the current date in UTC."""
    return datetime.now(UTC).date()


def utc_yesterday() -> date:
    """Return yesterday's UTC date, the default run date for daily jobs."""
    return utc_today() - timedelta(days=1)


def utc_midnight(day: date) -> datetime:
    """Return midnight UTC at the start of ``day``."""
    return datetime.combine(day, time.min, UTC)


def period_index(epoch: Column, period_seconds: int) -> Column:
    """Return the number of whole periods between the Unix epoch and ``epoch``."""
    return F.floor(epoch / period_seconds)


def utc_date(epoch: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.date_from_unix_date(period_index(epoch, DAY).cast("int"))


def utc_hour(epoch: Column) -> Column:
    """Extract the UTC hour of day (0 to 23) from epoch seconds."""
    return period_index(F.pmod(epoch, F.lit(DAY)), HOUR).cast("int")


def service_date(epoch: Column) -> Column:
    """Convert epoch seconds to a service date."""
    return utc_date(epoch - SERVICE_DAY_START)


def local_date(timestamp: Column, time_zone: str) -> Column:
    """Return a timestamp's calendar date in an IANA time zone."""
    return utc_date(F.unix_seconds(F.from_utc_timestamp(timestamp, time_zone)))


def midnight_epoch(day: Column) -> Column:
    """Convert a date to epoch seconds at midnight UTC."""
    return F.unix_date(day).cast("long") * DAY


def week_start(day: Column) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.date_sub(day, F.weekday(day))


def is_weekend(day: Column) -> Column:
    """Check whether a date is a Saturday or Sunday."""
    return F.weekday(day) >= 5


def epoch_to_timestamp(epoch: Column, unit: EpochUnit = "s") -> Column:
    """Convert an epoch value to a timestamp, or null if it is outside the years 2000 to 2099."""
    scale, convert = {"s": (1, F.timestamp_seconds), "ms": (1000, F.timestamp_millis)}[
        unit
    ]
    in_range = epoch.between(_MIN_EPOCH * scale, _END_EPOCH * scale - 1)
    return F.when(in_range, convert(epoch))


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset. Return null if invalid.

    A plain cast would accept a bare year or time and would use the session time zone for strings
    without an offset. Fully specified timestamps, the common case, need only one regex match.
    """

    def extract_group(group: int, default: str) -> Column:
        extracted = F.regexp_extract(text, _ISO_PARTS, group)
        return F.coalesce(F.nullif(extracted, F.lit("")), F.lit(default))

    seconds = F.translate(extract_group(2, ":00"), ",", ".")
    completed = F.concat(
        F.regexp_extract(text, _ISO_PARTS, 1), seconds, extract_group(3, "Z")
    )
    normalized = F.when(text.rlike(_ISO_COMPLETE), text).when(
        text.rlike(_ISO_PARTS), completed
    )
    return normalized.try_cast("timestamp")


def is_timetable_time(text: Column) -> Column:
    """Check for H:MM:SS or HH:MM:SS format. Hours may exceed 23 for trips that cross midnight."""
    return text.rlike(_TIMETABLE_TIME)


def timetable_seconds(text: Column) -> Column:
    """Convert a timetable time to seconds since the service date's midnight, or null if invalid."""
    hours = F.substring_index(text, ":", 1).try_cast("int")
    minutes = F.substring(text, -5, 2).try_cast("int")
    seconds = F.substring(text, -2, 2).try_cast("int")
    return F.when(is_timetable_time(text), hours * HOUR + minutes * MINUTE + seconds)
