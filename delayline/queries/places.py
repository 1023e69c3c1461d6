"""Input sources and scratch outputs for queries that run jobs."""

from pyspark.sql import DataFrame, SparkSession

from delayline.sources.payloads import decode_minute_delays
from delayline.sources.scratch import scratch_path
from delayline.sources.tables import read_table, table_path
from delayline.sources.timetable_files import write_timetable_file
from delayline.sources.topics import FolderTopic, MessageArchive
from delayline.sources.warehouse import Warehouse


def open_archive(data_dir: str, table: str) -> MessageArchive:
    """Open a dataset's raw message table as a job source."""
    return MessageArchive(table_path(data_dir, table))


def read_archived_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and decode a dataset's per-minute delay messages."""
    return decode_minute_delays(open_archive(data_dir, "delay_messages").read(spark))


def export_timetable_csv(spark: SparkSession, data_dir: str, *tables: str) -> str:
    """Export the given timetable tables as CSV job inputs and return their directory."""
    output_dir = scratch_path(spark, "timetable")
    for table in tables:
        write_timetable_file(read_table(spark, data_dir, table), output_dir, table)
    return output_dir


def scratch_topic(spark: SparkSession) -> FolderTopic:
    """Create an empty topic in a scratch directory."""
    return FolderTopic(scratch_path(spark, "topic"))


def scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in a scratch directory."""
    return Warehouse(scratch_path(spark, "warehouse"))
