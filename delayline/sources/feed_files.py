"""Readers for feed messages saved by a poller, one binary file per fetch.

Files are stored at ``<feed_dir>/<feed_id>/<feed_type>/<name>.pb``. A numeric name is the poll time in
epoch seconds; otherwise the modification time is used. The output has the ``feed_blobs`` schema.
"""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_PATH_PATTERN = r"([^/]+)/([^/]+)/([^/]*)\.pb$"


def read_feed_files(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Read the feed messages currently in ``feed_dir`` as a batch DataFrame."""
    return _load(spark.read, feed_dir)


def stream_feed_files(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Read feed messages as a stream. Files must be fully written before getting their final name."""
    return _load(spark.readStream, feed_dir)


def _load(reader: DataFrameReader | DataStreamReader, feed_dir: str) -> DataFrame:
    # Derive columns from file metadata so that filters can prune files without opening them.
    path = F.col("_metadata.file_path")
    modified_at = F.col("_metadata.file_modification_time")
    feed_id, feed_type, file_stem = (
        F.regexp_extract(path, _PATH_PATTERN, group) for group in (1, 2, 3)
    )
    poll_epoch = F.coalesce(file_stem.try_cast("long"), F.unix_seconds(modified_at))
    binary_files = reader.load(
        feed_dir,
        "binaryFile",
        _BINARY_FILE_SCHEMA,
        recursiveFileLookup=True,
        pathGlobFilter="*.pb",
    )
    return binary_files.select(
        F.xxhash64(feed_id, feed_type, file_stem).alias("blob_id"),
        feed_id.alias("feed_id"),
        feed_type.alias("feed_type"),
        poll_epoch.alias("poll_epoch"),
        F.col("content").alias("body"),
    )
