"""Keyed tables for streaming upserts, whose cost scales with batch size rather than table size.

Each micro-batch adds a *segment*: a Parquet folder with its latest row per key, named after the
batch range it covers. Segments are merged on read. Similarly sized segments are compacted as they
accumulate, which keeps write amplification logarithmic and the segment count low.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from delayline.operators.groups import last_per_key
from delayline.sources import files
from delayline.sources.scratch import ManagedFolder
from delayline.sources.tables import empty_dataframe

_SEGMENT_NAME = re.compile(r"batches-(\d+)-(\d+)-\w+")
_COMPACTION_FAN_IN = 8


@dataclass(frozen=True)
class _Segment:
    first: int
    last: int
    path: str


class KeyedTable:
    """A single-writer table that keeps the latest row per ``keys``, as ranked by ``order``.

    Files are sorted by the keys, so filtering on the first key skips most of a large segment. After
    compaction, the writer deletes only the source segments it created. Compacted segments from
    earlier runs remain in storage but are no longer read. ``in_chunks`` is passed to
    ``last_per_key`` when writing a segment.
    """

    def __init__(
        self,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        order: Sequence[str],
        in_chunks: bool = False,
    ):
        self.path = path
        self.schema = schema
        self.keys = keys
        self.order = order
        self._in_chunks = in_chunks
        self._written: dict[str, ManagedFolder] = {}

    def versions(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """Read all stored row versions, optionally only from batches earlier than ``before``."""
        return self._scan(spark, self._segments(spark, before))

    def newest(self, versions: DataFrame, in_chunks: bool = False) -> DataFrame:
        """Deduplicate ``versions`` to the latest row per key."""
        return last_per_key(
            versions.select(*self.schema.names), self.keys, self.order, in_chunks
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the current row for each key."""
        return self.newest(self.versions(spark))

    def upsert(
        self, df: DataFrame, batch_id: int, keep: Column | None = None
    ) -> DataFrame:
        """Write a micro-batch idempotently and return its stored rows.

        Older rows that do not match ``keep`` are dropped during compaction. The current batch is
        excluded from compaction so that a replay can still read the table's previous state.
        """
        spark = df.sparkSession
        existing = [
            segment for segment in self._segments(spark) if segment.last == batch_id
        ]
        batch_segments = existing or [self._write(df, batch_id, batch_id)]
        self._merge_small(spark, self._segments(spark, batch_id), keep)
        return self._scan(spark, batch_segments)

    def _segments(
        self, spark: SparkSession, before: int | None = None
    ) -> list[_Segment]:
        """List committed segments that have not been superseded, oldest first."""
        matches = filter(
            None, map(_SEGMENT_NAME.fullmatch, files.children(spark, self.path))
        )
        candidates = [
            _Segment(int(m[1]), int(m[2]), files.join(self.path, m[0])) for m in matches
        ]
        active = []
        for segment in sorted(
            candidates, key=lambda segment: (segment.first, -segment.last)
        ):
            is_superseded = active and segment.last <= active[-1].last
            is_in_range = before is None or segment.last < before
            if (
                is_in_range
                and not is_superseded
                and files.is_write_complete(spark, segment.path)
            ):
                active.append(segment)
        return active

    def _scan(self, spark: SparkSession, segments: Sequence[_Segment]) -> DataFrame:
        if not segments:
            return empty_dataframe(spark, self.schema)
        return spark.read.schema(self.schema).parquet(
            *(segment.path for segment in segments)
        )

    def _write(self, df: DataFrame, first_batch: int, last_batch: int) -> _Segment:
        folder = ManagedFolder(
            df.sparkSession, self.path, f"batches-{first_batch}-{last_batch}"
        )
        latest_df = self.newest(df, self._in_chunks)
        latest_df.sortWithinPartitions(*self.keys).write.parquet(folder.path)
        self._written[folder.path] = folder
        return _Segment(first_batch, last_batch, folder.path)

    def _merge_small(
        self, spark: SparkSession, segments: list[_Segment], keep: Column | None
    ) -> None:
        """Compact segments, starting at the oldest that is no larger than all newer ones combined.

        Do nothing if fewer than ``_COMPACTION_FAN_IN`` segments qualify.
        """
        if len(segments) < _COMPACTION_FAN_IN:
            return
        sizes = [files.total_bytes(spark, segment.path) for segment in segments]
        start_indices = (
            i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
        )
        to_merge = segments[next(start_indices, len(segments)) :]
        if len(to_merge) >= _COMPACTION_FAN_IN:
            df = self._scan(spark, to_merge)
            self._write(
                df if keep is None else df.filter(keep),
                to_merge[0].first,
                to_merge[-1].last,
            )
            for segment in to_merge:
                if segment.path in self._written:
                    self._written.pop(segment.path).remove()
