"""Load and export timetable releases as CSV files."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delayline import schemas
from delayline.plans.timetable_checks import with_problems
from delayline.session import run_concurrently
from delayline.sources import files
from delayline.sources.scratch import cached
from delayline.sources.tables import read_table, table_path
from delayline.sources.timetable_files import read_timetable_file, write_timetable_file


def load_timetable(
    spark: SparkSession, timetable: str, destination: str, multi_line: bool = False
) -> DataFrame:
    """Validate the timetable files, write the valid rows and quarantine the rest.

    ``destination`` is a new dataset directory for this release's five tables. Invalid rows are
    written to its ``quarantine`` subdirectory with a ``problems`` column.
    Returns one row per invalid line and problem.
    """
    quarantine_dir = files.join(destination, "quarantine")

    def read_source(table: str) -> DataFrame:
        return read_timetable_file(spark, timetable, table, multi_line)

    def load_table(table: str) -> DataFrame:
        is_invalid = F.size("problems") > 0
        with cached(with_problems(source_tables, table)) as validated:
            validated.filter(is_invalid).write.parquet(
                table_path(quarantine_dir, table)
            )
            validated.filter(~is_invalid).drop("problems").write.parquet(
                table_path(destination, table)
            )
        invalid_rows = spark.read.schema(validated.schema).parquet(
            table_path(quarantine_dir, table)
        )
        return invalid_rows.select(
            F.lit(table).alias("table_name"),
            "line_no",
            F.explode("problems").alias("problem"),
        )

    source_tables = dict(
        zip(schemas.TIMETABLE, run_concurrently(spark, read_source, schemas.TIMETABLE))
    )
    return reduce(
        DataFrame.unionByName, run_concurrently(spark, load_table, source_tables)
    )


def export_timetable(spark: SparkSession, data_dir: str, destination: str) -> None:
    """Export a dataset's timetable tables as CSV files, for example to correct them."""

    def export_table(table: str) -> None:
        write_timetable_file(read_table(spark, data_dir, table), destination, table)

    run_concurrently(spark, export_table, schemas.TIMETABLE)
