"""Store intermediate results in the cluster's shared folder so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from delayline.session import is_local
from delayline.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


class ManagedFolder:
    """A uniquely named folder owned by this process. The library only deletes such folders."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self._spark = spark
        self.path = files.join(parent, f"{label}-{uuid.uuid4().hex}")

    def remove(self) -> None:
        """Delete the folder recursively."""
        fs, hadoop_path = files.locate(self._spark, self.path)
        fs.delete(hadoop_path, True)


_application_folders: dict[str, ManagedFolder] = {}
_workspace: ContextVar[ManagedFolder | None] = ContextVar("workspace", default=None)
_databases: list[str] = []


@cache
def _create_local_temp_folder() -> tempfile.TemporaryDirectory:
    """Create a temporary folder that is reused until the process exits."""
    return tempfile.TemporaryDirectory(prefix="delayline-", ignore_cleanup_errors=True)


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not is_local(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    return _create_local_temp_folder().name


def _current_folder(spark: SparkSession) -> str:
    """Return the thread's innermost workspace, falling back to the application's scratch folder."""
    app_id = spark.sparkContext.applicationId
    if app_id not in _application_folders:
        _application_folders[app_id] = ManagedFolder(
            spark, shared_folder(spark), "delayline"
        )
    return (_workspace.get() or _application_folders[app_id]).path


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under this application's scratch folder."""
    return ManagedFolder(spark, _current_folder(spark), label).path


def scratch_database() -> str:
    """Return a unique database name so that a scratch warehouse never overwrites a real table."""
    _databases.append(f"delayline_{uuid.uuid4().hex}")
    return _databases[-1]


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to a scratch table and return a DataFrame that reads it back.

    This truncates the lineage, survives executor loss, and gives the optimizer the actual size.
    """
    return _write_and_reload(rows, scratch_path(rows.sparkSession, label))


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def workspace(
    spark: SparkSession, label: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Scope this thread's new scratch tables to the context and delete them on exit.

    Yields a function like ``materialize`` for results that must outlive the context.
    """
    parent_path = _current_folder(spark)
    workspace_folder = ManagedFolder(spark, parent_path, f"{label}-steps")
    token = _workspace.set(workspace_folder)
    try:
        yield lambda rows: _write_and_reload(
            rows, ManagedFolder(spark, parent_path, label).path
        )
    finally:
        _workspace.reset(token)
        workspace_folder.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the context. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def cleanup_scratch(spark: SparkSession) -> None:
    """Remove this application's scratch tables. DataFrames that read them become unusable."""
    while _databases:
        spark.sql(f"DROP DATABASE IF EXISTS {_databases.pop()} CASCADE")
    folder = _application_folders.pop(spark.sparkContext.applicationId, None)
    if folder:
        folder.remove()
