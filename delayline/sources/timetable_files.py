"""Read and write GTFS static CSV files in a timetable folder."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delayline import schemas
from delayline.operators.joins import lookup_join
from delayline.operators.ordered import Ordering, scan, sum_before
from delayline.sources import files
from delayline.sources.scratch import materialize
from delayline.sources.tables import empty_dataframe

log = logging.getLogger(__name__)

# File names defined by the GTFS specification.
TIMETABLE_FILE_NAMES = {
    "routes": "routes.txt",
    "stops": "stops.txt",
    "trips": "trips.txt",
    "stop_times": "stop_times.txt",
    "calendars": "calendar.txt",
}

# RFC 4180: quotes are escaped by doubling, and whitespace is part of the field.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def file_path(folder: str, table: str) -> str:
    """Return a timetable table's path, which may be a single file or a folder of part files."""
    return files.join(folder, TIMETABLE_FILE_NAMES[table])


def read_timetable_file(
    spark: SparkSession, folder: str, table: str, multi_line: bool = False
) -> DataFrame:
    """Read a timetable file using its declared schema. A missing file reads as empty.

    Columns are matched by header name because agencies may reorder or omit them. Values are read
    as strings first to preserve IDs such as ``01``; unparseable numbers and dates become null.
    If there is no ``line_no`` column, records are numbered from 1. GTFS forbids line breaks in
    fields; ``multi_line`` allows them, but limits parallelism to one task per file.
    """
    schema = schemas.TIMETABLE[table]
    path = file_path(folder, table)
    if not files.exists(spark, path):
        log.info("There is no %s; going on without it.", path)
        return empty_dataframe(spark, schema)
    raw_df = spark.read.csv(path, multiLine=multi_line, **_CSV_OPTIONS)
    columns_by_name = {name.strip(): raw_df[i] for i, name in enumerate(raw_df.columns)}

    def parse_field(field):
        value = columns_by_name.get(field.name, F.lit(None).cast("string"))
        if field.dataType == schemas.DATE:
            value = F.regexp_replace(value, r"^(\d{4})(\d\d)(\d\d)$", "$1-$2-$3")
        return value.try_cast(field.dataType).alias(field.name)

    df = raw_df.select(*map(parse_field, schema))
    return (
        df
        if "line_no" in columns_by_name
        else _with_line_numbers(df).select(*schema.names)
    )


def _with_line_numbers(df: DataFrame) -> DataFrame:
    """Set ``line_no`` from each row's index in its file split and the earlier splits' row count."""
    split_keys = ["file_path", "file_block_start"]
    indexed_df = materialize(
        df.select(
            "*",
            *(F.col("_metadata")[name].alias(name, metadata={}) for name in split_keys),
            F.monotonically_increasing_id().alias("place"),
        ),
        "csv-records",
    )
    counts_df = indexed_df.groupBy(*split_keys).agg(
        F.count("*").alias("size"), F.min("place").alias("first")
    )
    offsets_df = scan(counts_df, Ordering([], split_keys), before=sum_before("size"))
    return lookup_join(indexed_df, offsets_df, split_keys, "inner").withColumn(
        "line_no", F.col("before") + F.col("place") - F.col("first") + 1
    )


def write_timetable_file(df: DataFrame, folder: str, table: str) -> None:
    """Export a timetable table as CSV part files with headers, preserving its line numbers."""

    def format_field(field):
        value = F.col(field.name).cast("string")
        if field.dataType == schemas.DATE:
            value = F.replace(value, F.lit("-"))
        return value.alias(field.name)

    df.select(*map(format_field, schemas.TIMETABLE[table])).write.csv(
        file_path(folder, table), **_CSV_OPTIONS
    )
