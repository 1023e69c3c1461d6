"""Warehouse storage: daily and hourly route delays, the monthly archive, and catalog DDL."""

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from delayline import schemas
from delayline.sources import files
from delayline.sources.partitioned import PartitionedTable
from delayline.sources.tables import empty_dataframe

log = logging.getLogger(__name__)

DAILY_TABLE = "route_delay_daily"
HOURLY_TABLE = "route_delay_hourly"
DEFAULT_DATABASE = "transit"
ROUTE_DAY_KEY = ["event_date", "route_id"]

_ARCHIVE_TABLE = "route_delay_monthly"
_ARCHIVE_PREFIX = "before-"

_TABLE_COMMENTS = {
    DAILY_TABLE: "Mean delay by route and UTC date",
    HOURLY_TABLE: "Mean delay by route and UTC hour",
}
_STATEMENT_END = ";\n"
_CREATE_TABLE_TEMPLATE = """\
CREATE TABLE IF NOT EXISTS {name} ({columns})
USING PARQUET
OPTIONS (compression 'snappy')
PARTITIONED BY (event_date)
LOCATION {location}
COMMENT {comment}
TBLPROPERTIES ('parquet.compression' = 'snappy')"""


@dataclass(frozen=True)
class Warehouse:
    """The aggregate tables stored under ``<root>/aggregates``."""

    root: str

    def _path(self, *parts: str) -> str:
        return files.join(self.root, "aggregates", *parts)

    @property
    def daily(self) -> PartitionedTable:
        """The daily table, with one row per route and date."""
        return PartitionedTable(self._path(DAILY_TABLE), schemas.DAILY)

    @property
    def hourly(self) -> PartitionedTable:
        """The hourly table, with one row per route, date and hour."""
        return PartitionedTable(self._path(HOURLY_TABLE), schemas.HOURLY)

    def read_daily(self, spark: SparkSession) -> DataFrame:
        """Read the daily rows that have not been rolled up into the monthly archive."""
        return self.daily.read(spark).filter(self.is_live(spark))

    def is_live(self, spark: SparkSession) -> Column:
        """Return a predicate for unexpired dates. All daily reads and writes must apply it."""
        cutoff = self.horizon(spark)
        return F.col("event_date") >= cutoff if cutoff else F.lit(True)

    def archive_path(self, cutoff: date) -> str:
        """Return the path where a retention run stores monthly totals for the dates it expires."""
        return self._path(_ARCHIVE_TABLE, f"{_ARCHIVE_PREFIX}{cutoff}")

    def _cutoffs(self, spark: SparkSession) -> list[date]:
        cutoffs = [
            date.fromisoformat(name.removeprefix(_ARCHIVE_PREFIX))
            for name in files.children(spark, self._path(_ARCHIVE_TABLE))
            if name.startswith(_ARCHIVE_PREFIX)
        ]
        return [
            day
            for day in cutoffs
            if files.is_write_complete(spark, self.archive_path(day))
        ]

    def horizon(self, spark: SparkSession) -> date | None:
        """Return the first unexpired date. It advances only after the archive write completes."""
        return max(self._cutoffs(spark), default=None)

    def read_archive(self, spark: SparkSession) -> DataFrame:
        """Read the monthly totals from all retention runs. A month may span multiple runs."""
        paths = [self.archive_path(cutoff) for cutoff in self._cutoffs(spark)]
        if not paths:
            return empty_dataframe(spark, schemas.MONTHLY)
        return spark.read.schema(schemas.MONTHLY).parquet(*paths)

    def register(self, spark: SparkSession, database: str = DEFAULT_DATABASE) -> str:
        """Register unexpired daily partitions as an external table and return its qualified name.

        Creates the database and table if needed and syncs catalog partitions with the date
        directories, so it is safe to call after every write. The hourly table is also registered
        once it has a partition.
        """
        warn_if_transient(spark)
        spark.sql(self._create_database(spark, database))
        name = _register_table(spark, database, DAILY_TABLE, self.daily)
        expired = self.expired_dates(spark)
        if expired:
            # A full repair would temporarily re-register the expired partitions.
            active = sorted(set(self.daily.partitions(spark)) - set(expired))
            spark.sql(
                f"ALTER TABLE {name} DROP IF EXISTS {_partition_specs(expired, ', ')}"
            )
            spark.sql(f"MSCK REPAIR TABLE {name} DROP PARTITIONS")
            if active:
                spark.sql(
                    f"ALTER TABLE {name} ADD IF NOT EXISTS {_partition_specs(active, ' ')}"
                )
        else:
            spark.sql(_repair_table_sql(name))
        if self.hourly.partitions(spark):
            spark.sql(
                _repair_table_sql(
                    _register_table(spark, database, HOURLY_TABLE, self.hourly)
                )
            )
        return name

    def catalog_script(
        self, spark: SparkSession, database: str = DEFAULT_DATABASE
    ) -> str:
        """Return a SQL script that creates the daily table and discovers its partitions when run.

        The script is idempotent. It excludes a hard-coded list of currently expired partitions,
        so regenerate it after each retention run.
        """
        name = qualified_table_name(database)
        expired = self.expired_dates(spark)
        files.make_folder(spark, self.daily.path)
        statements = [
            self._create_database(spark, database),
            _create_table_sql(spark, database, DAILY_TABLE, self.daily),
            _repair_table_sql(name),
        ]
        if expired:
            statements.append(
                f"ALTER TABLE {name} DROP IF EXISTS {_partition_specs(expired, ', ')}"
            )
        return "\n".join(statement + _STATEMENT_END for statement in statements)

    def expired_dates(self, spark: SparkSession) -> list[str]:
        """Return archived dates whose partitions still exist. The library no longer reads them."""
        cutoff = self.horizon(spark)
        if cutoff is None:
            return []
        return [day for day in self.daily.partitions(spark) if day < cutoff.isoformat()]

    def _create_database(self, spark: SparkSession, database: str) -> str:
        location = _quote_literal(
            files.qualify_path(spark, files.join(self.root, "databases", database))
        )
        return f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} LOCATION {location}"


def qualified_table_name(database: str, table: str = DAILY_TABLE) -> str:
    """Return the database-qualified name of a warehouse table."""
    return f"{_quote_identifier(database)}.{table}"


def run_catalog_script(spark: SparkSession, script: str) -> None:
    """Execute the output of ``Warehouse.catalog_script`` as plain SQL statements."""
    warn_if_transient(spark)
    for statement in filter(str.strip, script.split(_STATEMENT_END)):
        spark.sql(statement)


def warn_if_transient(spark: SparkSession) -> None:
    """Warn if the catalog is in-memory, since its tables do not persist across sessions."""
    in_memory = spark.conf.get("spark.sql.catalogImplementation") == "in-memory"
    if in_memory and spark.catalog.currentCatalog() == "spark_catalog":
        log.warning(
            "This session's catalog is in memory, so its tables end with the session. Use a"
            " metastore, or run the SQL from `delayline warehouse script` in each session."
        )


def _create_table_sql(
    spark: SparkSession, database: str, name: str, table: PartitionedTable
) -> str:
    return _CREATE_TABLE_TEMPLATE.format(
        name=qualified_table_name(database, name),
        columns=table.schema.toDDL(),
        location=_quote_literal(files.qualify_path(spark, table.path)),
        comment=_quote_literal(_TABLE_COMMENTS[name]),
    )


def _register_table(
    spark: SparkSession, database: str, name: str, table: PartitionedTable
) -> str:
    files.make_folder(spark, table.path)
    spark.sql(_create_table_sql(spark, database, name, table))
    _require_location(
        spark,
        qualified_table_name(database, name),
        files.qualify_path(spark, table.path),
    )
    return qualified_table_name(database, name)


def _repair_table_sql(table_name: str) -> str:
    return f"MSCK REPAIR TABLE {table_name} SYNC PARTITIONS"


def _partition_specs(dates: Iterable[str], separator: str) -> str:
    return separator.join(
        f"PARTITION (event_date = {_quote_literal(day)})" for day in dates
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("\n", "\\n") + "'"
    )


def _require_location(spark: SparkSession, table_name: str, location: str) -> None:
    details = spark.sql(f"DESCRIBE TABLE EXTENDED {table_name}").collect()
    catalog_location = next(
        row.data_type for row in details if row.col_name == "Location"
    )
    if files.qualify_path(spark, catalog_location) != location:
        raise ValueError(
            f"{table_name} already exists for {catalog_location}, not for {location}."
        )
