"""JSON encoding and decoding for the two topics: feed events and one-minute route delays.

Decoding never fails. If a payload is not exactly one JSON object, all its fields are null. A field
of the wrong type becomes null without affecting the others, and unknown fields are ignored.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from delayline import schemas
from delayline.functions.columns import any_of
from delayline.functions.times import (
    EpochUnit,
    parse_instant,
    epoch_to_timestamp,
    utc_date,
)

TRIP_UPDATE = "trip_update"
VEHICLE_POSITION = "vehicle_position"
EVENT_TABLES = {TRIP_UPDATE: "trip_updates", VEHICLE_POSITION: "vehicle_positions"}

_JSON_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?"
_JSON_READ_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_WRITE_OPTIONS = {"ignoreNullFields": "false", "timeZone": "UTC"}


def _evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a one-row generator so that downstream filters do not recompute it."""
    return F.explode(F.array(value))


def _quote_numeric_ids(payload: Column, schema: StructType) -> Column:
    """Quote numbers in string fields so the JSON parser does not turn route ID 1e1 into 10.0."""
    names = "|".join(field.name for field in schema if field.dataType == schemas.TEXT)
    return F.regexp_replace(
        payload,
        rf'("(?:{names})"\s*:\s*)({_JSON_NUMBER_PATTERN})(?=\s*[,}}])',
        '$1"$2"',
    )


def _decode(messages: DataFrame, schema: StructType) -> DataFrame:
    """Parse the payload into columns and flag malformed messages with ``is_broken``."""
    # The JSON parser stops after the first value and would accept trailing garbage. To detect it,
    # wrap the payload in an array, followed by a sentinel holding its hash, which it cannot forge.
    payload = _quote_numeric_ids(F.col("payload"), schema)
    checksum = F.xxhash64("payload")
    wrapped = F.concat(
        F.lit("["), payload, F.lit(',{"_seal":'), checksum.cast("string"), F.lit("}]")
    )
    envelope_schema = ArrayType(schemas.build_struct(schema, _seal=schemas.LONG))
    is_valid = (F.size("_read") == 2) & (F.get("_read", 1)["_seal"] == checksum)
    return (
        messages.withColumn(
            "_read",
            _evaluate_once(F.from_json(wrapped, envelope_schema, _JSON_READ_OPTIONS)),
        )
        .withColumn("_read", F.when(is_valid, F.get("_read", 0)))
        .select(
            *messages.columns, "_read.*", F.col("_read").isNull().alias("is_broken")
        )
        .drop("_seal")
    )


def decode_events(messages: DataFrame, epoch_unit: EpochUnit = "s") -> DataFrame:
    """Decode all event messages and add ``is_broken``, ``event_time`` and ``poll_epoch``.

    The last two are null if the ``timestamp`` field is missing or implausible in ``epoch_unit``.
    """
    event_time = epoch_to_timestamp(F.col("timestamp"), epoch_unit)
    return (
        _decode(messages, schemas.EVENT_PAYLOAD)
        .withColumns(
            {"event_time": event_time, "poll_epoch": F.unix_seconds(event_time)}
        )
        .drop("timestamp")
    )


def decode_minute_delays(messages: DataFrame) -> DataFrame:
    """Decode delay messages with a valid ``window_start`` and add its UTC ``event_date``."""
    return (
        _decode(messages, schemas.DELAY_PAYLOAD)
        .select(
            "msg_id",
            "received_at",
            "route_id",
            "avg_delay_seconds",
            _evaluate_once(parse_instant(F.col("window_start"))).alias("window_start"),
        )
        .filter(F.col("window_start").isNotNull())
        .withColumn("event_date", utc_date(F.unix_seconds("window_start")))
    )


def decode_minute_delays_for_date(messages: DataFrame, event_date: date) -> DataFrame:
    """Run ``decode_minute_delays`` for one UTC date, prefiltering to avoid parsing distant dates.

    A UTC offset shifts a date by at most one day, so a matching payload contains the target date or
    an adjacent one, unless its digits are written as JSON Unicode escapes.
    """
    substrings = [str(event_date + timedelta(offset)) for offset in (0, -1, 1)] + [
        "\\u"
    ]
    candidates_df = messages.filter(
        any_of(F.col("payload").contains(s) for s in substrings)
    )
    return decode_minute_delays(candidates_df).filter(F.col("event_date") == event_date)


def encode_events(events: DataFrame) -> DataFrame:
    """Serialize each event to JSON with the fields for its event type, including nulls."""

    def encode_event_type(event_type: str, detail_schema: StructType) -> Column:
        fields = [
            *schemas.EVENT_IDS.names,
            *detail_schema.names,
            F.col("poll_epoch").alias("timestamp"),
        ]
        payload = F.to_json(F.struct(*fields), _JSON_WRITE_OPTIONS)
        return F.when(F.col("event_type") == event_type, payload)

    schemas_by_type = {
        TRIP_UPDATE: schemas.PREDICTION,
        VEHICLE_POSITION: schemas.POSITION,
    }
    payload_exprs = [
        encode_event_type(event_type, detail_schema)
        for event_type, detail_schema in schemas_by_type.items()
        if set(detail_schema.names) <= set(events.columns)
    ]
    return events.select(F.coalesce(*payload_exprs).alias("payload"))


def encode_minute_delays(minute_delays: DataFrame) -> DataFrame:
    """Serialize delays to one JSON message per window and route."""
    fields = F.struct(*schemas.DELAY_PAYLOAD.names)
    return minute_delays.select(F.to_json(fields, _JSON_WRITE_OPTIONS).alias("payload"))
