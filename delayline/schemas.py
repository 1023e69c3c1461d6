"""Explicit schemas for all messages, input tables and stored tables. No schema is inferred."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
DATE = DateType()
DOUBLE = DoubleType()
FLOAT = FloatType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TIMESTAMP = TimestampType()


def build_struct(*bases: StructType, **fields: DataType) -> StructType:
    """Build a struct with the fields of ``bases`` followed by ``fields``, all nullable."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in fields.items()]
    )


# The subset of a GTFS-Realtime feed message that the library reads.

_TRIP = build_struct(route_id=TEXT, trip_id=TEXT)
_STOP_TIME_UPDATE = build_struct(
    stop_id=TEXT, arrival=build_struct(delay=INT), departure=build_struct(delay=INT)
)
_POSITION = build_struct(latitude=FLOAT, longitude=FLOAT, bearing=FLOAT, speed=FLOAT)
FEED_ENTITIES = ArrayType(
    build_struct(
        trip_update=build_struct(
            trip=_TRIP, stop_time_update=ArrayType(_STOP_TIME_UPDATE)
        ),
        vehicle=build_struct(trip=_TRIP, position=_POSITION),
    )
)

# Topics and their JSON payloads.

MESSAGE = build_struct(msg_id=LONG, received_at=TIMESTAMP, payload=TEXT)
EVENT_IDS = build_struct(event_type=TEXT, route_id=TEXT, trip_id=TEXT)
PREDICTION = build_struct(stop_id=TEXT, delay_seconds=INT)
POSITION = build_struct(latitude=DOUBLE, longitude=DOUBLE, bearing=DOUBLE, speed=DOUBLE)
EVENT_PAYLOAD = build_struct(EVENT_IDS, PREDICTION, POSITION, timestamp=LONG)
_ROUTE_MEAN = build_struct(route_id=TEXT, avg_delay_seconds=DOUBLE)
DELAY_PAYLOAD = build_struct(
    build_struct(window_start=TEXT, window_end=TEXT), _ROUTE_MEAN
)
MINUTE_DELAY = build_struct(
    build_struct(window_start=TIMESTAMP, window_end=TIMESTAMP), _ROUTE_MEAN
)

# GTFS static files. ``line_no`` records the row order in the source file.

WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)
ROUTE_NAMES = build_struct(route_short_name=TEXT, route_long_name=TEXT)
TIMETABLE = {
    "routes": build_struct(
        build_struct(line_no=LONG, route_id=TEXT, agency_id=TEXT),
        ROUTE_NAMES,
        route_type=TEXT,
        route_desc=TEXT,
    ),
    "stops": build_struct(
        line_no=LONG,
        stop_id=TEXT,
        stop_name=TEXT,
        stop_lat=DOUBLE,
        stop_lon=DOUBLE,
        location_type=INT,
        parent_station=TEXT,
    ),
    "trips": build_struct(
        line_no=LONG,
        trip_id=TEXT,
        route_id=TEXT,
        service_id=TEXT,
        trip_headsign=TEXT,
        direction_id=INT,
        block_id=TEXT,
    ),
    "stop_times": build_struct(
        line_no=LONG,
        trip_id=TEXT,
        arrival_time=TEXT,
        departure_time=TEXT,
        stop_id=TEXT,
        stop_sequence=INT,
    ),
    "calendars": build_struct(
        line_no=LONG,
        service_id=TEXT,
        **dict.fromkeys(WEEKDAYS, INT),
        start_date=DATE,
        end_date=DATE,
    ),
}

# Warehouse tables.

DAILY = build_struct(
    build_struct(event_date=DATE, route_id=TEXT), ROUTE_NAMES, avg_delay_seconds=DOUBLE
)
HOURLY = build_struct(
    event_date=DATE,
    hour_of_day=INT,
    route_id=TEXT,
    avg_delay_seconds=DOUBLE,
    window_count=LONG,
)
MONTHLY = build_struct(
    period_start=DATE, route_id=TEXT, delay_sum=DOUBLE, row_count=LONG, value_count=LONG
)

# Parquet tables in a dataset directory, keyed by table name.

_EVENT = build_struct(build_struct(msg_id=LONG), EVENT_IDS)
_POLL = build_struct(feed_id=TEXT, feed_type=TEXT, poll_epoch=LONG)
TABLES = {
    "trip_updates": build_struct(
        _EVENT, PREDICTION, poll_epoch=LONG, received_at=TIMESTAMP
    ),
    "vehicle_positions": build_struct(
        _EVENT, POSITION, poll_epoch=LONG, received_at=TIMESTAMP
    ),
    "event_messages": MESSAGE,
    "delay_messages": MESSAGE,
    "feed_polls": build_struct(
        build_struct(poll_id=LONG), _POLL, feed_epoch=LONG, entity=FEED_ENTITIES
    ),
    "feed_blobs": build_struct(build_struct(blob_id=LONG), _POLL, body=BINARY),
    "route_delay_history": build_struct(DAILY, written_at=TIMESTAMP),
    **TIMETABLE,
}
