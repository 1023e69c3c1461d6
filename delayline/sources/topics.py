"""Message sources and sinks: Kafka, a directory of JSON Lines files, or a Parquet archive.

All sources return ``msg_id``, ``received_at`` and ``payload``, and all sinks write a ``payload``
column, so jobs are independent of the backend.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from typing import Literal
from urllib.parse import parse_qsl, urlsplit

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from delayline import schemas
from delayline.session import register_pickle_by_value
from delayline.sources import files
from delayline.sources.checkpoints import is_first_run, validate_output_folder
from delayline.sources.tables import ensure_min_parallelism, stream_parquet

register_pickle_by_value(__name__)

StartPosition = Literal["earliest", "latest"]

_KAFKA_OFFSET_BITS = 48


class MessageSource(ABC):
    """Base class for batch and streaming message sources."""

    @abstractmethod
    def read(self, spark: SparkSession, since: datetime | None = None) -> DataFrame:
        """Read stored messages as a batch. Seekable sources may skip those before ``since``."""

    @abstractmethod
    def follow(
        self, spark: SparkSession, start: StartPosition, checkpoint: str
    ) -> DataFrame:
        """Read messages as a stream. ``start`` applies only to a checkpoint's first run."""


class Topic(MessageSource):
    """A message source that is also a sink."""

    @abstractmethod
    def publish(self, messages: DataFrame) -> None:
        """Append a batch of messages."""

    @abstractmethod
    def stream_writer(self, messages: DataFrame, checkpoint: str) -> DataStreamWriter:
        """Return an unstarted writer that appends messages for the query using ``checkpoint``."""


@dataclass(frozen=True)
class KafkaTopic(Topic):
    """A Kafka topic with at-least-once writes. Requires Spark's Kafka connector.

    ``options`` are passed to the connector, e.g. ``kafka.group.id`` or ``maxOffsetsPerTrigger``.
    """

    brokers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read_options(self, start: StartPosition | datetime) -> dict[str, str]:
        """Return connector options for reading from a start position or timestamp."""
        if isinstance(start, datetime):
            start_options = {
                "startingTimestamp": str(int(start.timestamp() * 1000)),
                "startingOffsetsByTimestampStrategy": "latest",
            }
        else:
            start_options = {"startingOffsets": start}
        connection = {"kafka.bootstrap.servers": self.brokers, "subscribe": self.name}
        return {**connection, **start_options, **self.options}

    def write_options(self) -> dict[str, str]:
        """Return connector options for writing."""
        connection = {"kafka.bootstrap.servers": self.brokers, "topic": self.name}
        return {**connection, "kafka.enable.idempotence": "true", **self.options}

    @staticmethod
    def to_messages(records: DataFrame) -> DataFrame:
        """Convert Kafka records to messages, deriving ``msg_id`` from partition and offset."""
        partition_bits = F.shiftleft(
            F.col("partition").cast("long"), _KAFKA_OFFSET_BITS
        )
        return records.select(
            (partition_bits + F.col("offset")).alias("msg_id"),
            F.col("timestamp").alias("received_at"),
            F.col("value").cast("string").alias("payload"),
        )

    def read(self, spark: SparkSession, since: datetime | None = None) -> DataFrame:
        return self._load(spark, spark.read, since or "earliest")

    def follow(
        self, spark: SparkSession, start: StartPosition, checkpoint: str
    ) -> DataFrame:
        return self._load(spark, spark.readStream, start)

    def _load(
        self,
        spark: SparkSession,
        reader: DataFrameReader | DataStreamReader,
        start: StartPosition | datetime,
    ) -> DataFrame:
        # Kafka partitions may be few or skewed, so split them into offset ranges.
        reader_with_splits = reader.option(
            "minPartitions", spark.sparkContext.defaultParallelism
        )
        return self.to_messages(
            reader_with_splits.format("kafka")
            .options(**self.read_options(start))
            .load()
        )

    def publish(self, messages: DataFrame) -> None:
        values = messages.select(F.col("payload").alias("value"))
        values.write.format("kafka").options(**self.write_options()).save()

    def stream_writer(self, messages: DataFrame, checkpoint: str) -> DataStreamWriter:
        values = messages.select(F.col("payload").alias("value"))
        return values.writeStream.format("kafka").options(**self.write_options())


@dataclass(frozen=True)
class FolderTopic(Topic):
    """A directory of text files with one message per line. Streaming writes are exactly-once.

    Message IDs start from a hash of the file name and increase in line order.
    """

    path: str
    max_files: int | None = None

    @staticmethod
    def _to_messages(lines: DataFrame) -> DataFrame:
        # A split's line count is less than twice its size in bytes, so ID ranges cannot overlap.
        file_id = F.shiftright(F.xxhash64("_metadata.file_name"), 1)
        assign_ids = F.arrow_udf(
            _expand_to_consecutive_ids, schemas.LONG
        ).asNondeterministic()
        return lines.select(
            assign_ids(file_id + 2 * F.col("_metadata.file_block_start")).alias(
                "msg_id"
            ),
            F.col("_metadata.file_modification_time").alias("received_at"),
            F.col("value").alias("payload"),
        )

    def read(self, spark: SparkSession, since: datetime | None = None) -> DataFrame:
        lines = spark.read.text(self.path)
        modified_at = F.col("_metadata.file_modification_time")
        return self._to_messages(lines.filter(modified_at >= since) if since else lines)

    def follow(
        self, spark: SparkSession, start: StartPosition, checkpoint: str
    ) -> DataFrame:
        reader = spark.readStream
        if self.max_files:
            reader = reader.option("maxFilesPerTrigger", self.max_files)
        return self._to_messages(
            _apply_start_position(reader.text(self.path), start, checkpoint)
        )

    def publish(self, messages: DataFrame) -> None:
        if files.exists(
            messages.sparkSession, files.join(self.path, "_spark_metadata")
        ):
            raise ValueError(
                f"A stream writes {self.path}; its readers would not see a batch."
            )
        messages.select("payload").write.mode("append").text(self.path)

    def stream_writer(self, messages: DataFrame, checkpoint: str) -> DataStreamWriter:
        validate_output_folder(messages.sparkSession, checkpoint, self.path)
        return (
            messages.select("payload")
            .writeStream.format("text")
            .option("path", self.path)
        )


@dataclass(frozen=True)
class MessageArchive(MessageSource):
    """A Parquet archive of messages with their original IDs and arrival times.

    With ``seek``, batch reads assume the arrival times are reliable, filter out messages received
    before ``since`` and prune earlier ``archive_date`` partitions.
    """

    path: str
    max_files: int | None = None
    seek: bool = False

    def read(self, spark: SparkSession, since: datetime | None = None) -> DataFrame:
        messages = spark.read.schema(schemas.MESSAGE).parquet(self.path)
        if self.seek and since:
            messages = messages.filter(F.col("received_at") >= since)
            if "archive_date" in messages.columns:
                messages = messages.filter(
                    F.col("archive_date") >= since.astimezone(UTC).date()
                )
        return ensure_min_parallelism(messages.select(*schemas.MESSAGE.names), "msg_id")

    def follow(
        self, spark: SparkSession, start: StartPosition, checkpoint: str
    ) -> DataFrame:
        stream = stream_parquet(spark, self.path, schemas.MESSAGE, self.max_files)
        return _apply_start_position(stream, start, checkpoint)


def _expand_to_consecutive_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Convert each run of equal base IDs in a task to consecutive IDs starting at that base."""
    last_base_id, next_offset = None, 0
    for batch in batches:
        base_ids = batch.to_numpy()
        indices = np.arange(len(batch))
        is_run_start = np.append(
            base_ids[0] != last_base_id, base_ids[1:] != base_ids[:-1]
        )
        offsets = indices - np.maximum.accumulate(
            np.where(is_run_start, indices, -next_offset)
        )
        last_base_id = base_ids[-1]
        next_offset = offsets[-1] + 1
        yield pa.array(base_ids + offsets)


def _apply_start_position(
    stream: DataFrame, start: StartPosition, checkpoint: str
) -> DataFrame:
    """Skip files that predate the checkpoint's first run if that run started from "latest"."""
    spark = stream.sparkSession
    marker = files.join(checkpoint, "_started")
    if not (
        files.exists(spark, marker)
        or (start == "latest" and is_first_run(spark, checkpoint))
    ):
        return stream
    started_at = F.timestamp_millis(F.lit(files.create_marker(spark, marker)))
    return stream.filter(F.col("_metadata.file_modification_time") >= started_at)


def open_topic(address: str) -> Topic:
    """Open ``kafka://host:port[,host:port]/name[?option=value]`` or a directory as a topic."""
    if address.startswith("kafka://"):
        parts = urlsplit(address)
        return KafkaTopic(
            parts.netloc, parts.path.strip("/"), dict(parse_qsl(parts.query))
        )
    return FolderTopic(address)


def open_source(address: str) -> MessageSource:
    """Open ``NAME.parquet`` or ``NAME.parquet?seek`` as an archive, else use ``open_topic``."""
    topic = open_topic(address)
    path = address.removesuffix("?seek")
    if isinstance(topic, FolderTopic) and path.rstrip("/").endswith(".parquet"):
        return MessageArchive(path, seek=path != address)
    return topic
