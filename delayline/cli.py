"""Command-line interface. Each command exposes a library function's parameters as options."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from types import NoneType, UnionType
from typing import Literal, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from delayline import schemas
from delayline.jobs import (
    archive,
    derived,
    end_to_end,
    health,
    ingest,
    rollups,
    timetable,
    upkeep,
)
from delayline.models import forecast, trip_runs, weekly_patterns
from delayline.plans import reports
from delayline.queries import named_queries
from delayline.session import build_session
from delayline.sources.feed_files import stream_feed_files, read_feed_files
from delayline.sources.scratch import cleanup_scratch
from delayline.sources.tables import read_parquet, stream_parquet
from delayline.sources.timetable_files import TIMETABLE_FILE_NAMES, read_timetable_file
from delayline.sources.topics import MessageSource, Topic, open_source, open_topic
from delayline.sources.warehouse import Warehouse
from delayline.streaming import changes, landing, route_windows, trips, upserts
from delayline.streaming.runtime import Stream, await_stream

COMMANDS: dict[str, dict[str, Callable]] = {
    "job": {
        "ingest": ingest.ingest_polls,
        "ingest-binary": ingest.ingest_blobs,
        "position-delays": ingest.publish_position_delays,
        "nightly": rollups.run_nightly,
        "hourly": rollups.build_hourly,
        "rebuild-hourly": rollups.rebuild_hourly,
        "backfill": rollups.backfill,
        "replay": rollups.replay_minutes,
        "end-to-end": end_to_end.feeds_to_warehouse,
        "load-timetable": timetable.load_timetable,
        "export-timetable": timetable.export_timetable,
        "arrivals": derived.build_arrivals,
        "tracks": derived.clean_tracks,
        "activity": derived.sketch_activity,
        "archive": archive.archive_day,
        "health": health.check_health,
    },
    "stream": {
        "ingest": landing.start_ingest,
        "ingest-binary": landing.start_binary_ingest,
        "minute-delays": route_windows.start_minute_delays,
        "land": landing.start_landing,
        "dedupe": landing.start_deduplication,
        "changes": changes.start_prediction_changes,
        "sliding-delays": route_windows.start_sliding_delays,
        "hourly-ranking": route_windows.start_hourly_ranking,
        "alerts": route_windows.start_alerts,
        "trip-sessions": trips.start_trip_sessions,
        "position-predictions": trips.start_position_predictions,
        "departure-board": upserts.start_departure_board,
        "daily": upserts.start_daily_upsert,
    },
    "warehouse": {
        "load": upkeep.load_history,
        "register": upkeep.register_table,
        "script": upkeep.save_catalog_script,
        "restore": upkeep.restore_table,
        "inspect": upkeep.inspect_table,
        "compact": upkeep.compact,
        "fill-names": upkeep.fill_names,
        "retention": upkeep.apply_retention,
    },
    "report": {
        "recent": reports.recent_delays,
        "most-delayed": reports.most_delayed_routes,
        "on-time": reports.on_time_by_date,
        "trend": reports.network_delay_by_date,
        "heatmap": reports.hour_heatmap,
        "scorecard": reports.monthly_scorecard,
        "departure-board": upserts.read_departure_board,
    },
    "model": {
        "train-end-delay": trip_runs.train_end_delay,
        "train-late-runs": trip_runs.train_late_runs,
        "score": trip_runs.score_runs,
        "forecast": forecast.forecast_routes,
        "weekly-patterns": weekly_patterns.cluster_routes,
    },
    "query": named_queries(),
}

_GROUP_HELP = {
    "job": "batch jobs that publish messages or write tables",
    "stream": "streaming jobs; without --every they work off the backlog and stop",
    "warehouse": "upkeep of the daily table",
    "report": "the standing reports over the warehouse",
    "model": "training, scoring and forecasting",
    "query": "any named analysis or job, run over a dataset folder",
}

_ADDRESS_HELP = """
A TOPIC is kafka://host:port/name, a folder of JSON lines or, for reading, an archive whose name
ends in .parquet; add ?seek to let daily jobs skip its earlier dates. A TABLE is a Parquet path or
table:DATABASE.NAME. --daily and --hourly take the warehouse folder, timetable tables also take
their GTFS file, and --feed-blobs also takes files:FOLDER for saved feed messages.
"""

_CATALOG_PREFIX = "table:"
_FEED_FILES_PREFIX = "files:"
_MAX_DISPLAY_ROWS = 20


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


# Maps each parameter type to its argparse (type, metavar) pair.
_OPTION_TYPES = {
    str: (str, "TEXT"),
    int: (int, "N"),
    float: (float, "X"),
    date: (date.fromisoformat, "YYYY-MM-DD"),
    datetime: (_parse_timestamp, "ISO_TIME"),
    Topic: (open_topic, "TOPIC"),
    MessageSource: (open_source, "TOPIC"),
    Warehouse: (Warehouse, "FOLDER"),
    DataFrame: (str, "TABLE"),
    Stream: (str, "TABLE"),
}


def _parameter_type(parameter: inspect.Parameter):
    """Return a parameter's type annotation, unwrapping ``T | None`` to ``T``."""
    param_type = parameter.annotation
    if isinstance(param_type, UnionType):
        return next(member for member in get_args(param_type) if member is not NoneType)
    return param_type


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    param_type = _parameter_type(parameter)
    flag = "--" + parameter.name.replace("_", "-")
    if param_type is SparkSession:
        return
    if param_type is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif get_origin(param_type) is Literal:
        kwargs = {"choices": get_args(param_type)}
    else:
        kwargs = dict(zip(("type", "metavar"), _OPTION_TYPES[param_type]))
    # The default dates of named queries only apply to the sample dataset.
    if parameter.default is parameter.empty or isinstance(parameter.default, date):
        kwargs["required"] = True
    elif parameter.default is not None:
        kwargs.update(default=parameter.default, help="default: %(default)s")
    parser.add_argument(flag, **kwargs)


def build_parser() -> argparse.ArgumentParser:
    """Build the parser for ``delayline GROUP COMMAND [options]``."""
    parser = argparse.ArgumentParser(
        prog="delayline", description="Transit delay analytics."
    )
    group_parsers = parser.add_subparsers(required=True)
    for group, functions in COMMANDS.items():
        group_parser = group_parsers.add_parser(group, help=_GROUP_HELP[group])
        command_parsers = group_parser.add_subparsers(required=True, metavar="COMMAND")
        for name, function in functions.items():
            docstring = inspect.getdoc(function)
            signature = inspect.signature(function)
            command_parser = command_parsers.add_parser(
                name,
                help=docstring.splitlines()[0],
                description=docstring,
                epilog=_ADDRESS_HELP,
            )
            for parameter in signature.parameters.values():
                _add_option(command_parser, parameter)
            if signature.return_annotation is DataFrame:
                command_parser.add_argument(
                    "--output", metavar="FOLDER", help="save as Parquet"
                )
            command_parser.set_defaults(function=function)
    return parser


def _read_input(spark: SparkSession, table: str, address: str) -> DataFrame:
    """Read feed files, a catalog or warehouse table, or a timetable file; default to Parquet."""
    if address.startswith(_FEED_FILES_PREFIX):
        return read_feed_files(spark, address.removeprefix(_FEED_FILES_PREFIX))
    if address.startswith(_CATALOG_PREFIX):
        return spark.table(address.removeprefix(_CATALOG_PREFIX))
    if table == "daily":
        return Warehouse(address).read_daily(spark)
    if table == "hourly":
        return Warehouse(address).hourly.read(spark)
    directory, _, file_name = address.rpartition("/")
    if file_name == TIMETABLE_FILE_NAMES.get(table):
        return read_timetable_file(spark, directory or ".", table)
    return read_parquet(spark, address, schemas.TABLES[table])


def _read_input_stream(spark: SparkSession, table: str, address: str) -> Stream:
    """Stream feed files for a ``files:`` address, and Parquet otherwise."""
    if address.startswith(_FEED_FILES_PREFIX):
        return stream_feed_files(spark, address.removeprefix(_FEED_FILES_PREFIX))
    return stream_parquet(spark, address, schemas.TABLES[table])


def _resolve_argument(
    spark: SparkSession, parameter: inspect.Parameter, options: argparse.Namespace
):
    param_type = _parameter_type(parameter)
    if param_type is SparkSession:
        return spark
    value = getattr(options, parameter.name)
    if param_type == Stream:
        return _read_input_stream(spark, parameter.name, value)
    if param_type is DataFrame and value is not None:
        return _read_input(spark, parameter.name, value)
    return value


def run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a parsed command, then await its streaming query or save or show its DataFrame."""
    parameters = inspect.signature(options.function).parameters.values()
    result = options.function(
        *(_resolve_argument(spark, parameter, options) for parameter in parameters)
    )
    if isinstance(result, StreamingQuery):
        await_stream(result)
    elif result is not None and options.output:
        result.write.parquet(options.output)
    elif result is not None:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in its own Spark session."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(
        stream=sys.stderr, format="%(asctime)s %(levelname)s %(message)s"
    )
    logging.getLogger("delayline").setLevel(logging.INFO)
    spark = build_session()
    try:
        run(spark, options)
    except health.StaleDataError as exc:
        sys.exit(str(exc))
    finally:
        cleanup_scratch(spark)
        spark.stop()
