"""Decode binary GTFS-Realtime messages into the nested ``entity`` column of decoded polls.

Protobuf support is an optional Spark package, so the few fields we need are parsed here. Parsing
is vectorized: all messages at the same nesting level in a batch advance one field per iteration,
which keeps the work in numpy rather than in a per-field Python loop.
"""

from collections import defaultdict
from collections.abc import Iterator
from contextlib import AbstractContextManager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from delayline import schemas
from delayline.session import default_settings, register_pickle_by_value

register_pickle_by_value(__name__)

# Field numbers from the GTFS-Realtime spec. Each name has the same number wherever it is used.
FIELD_NUMBERS = {
    "entity": 2,
    "trip_update": 3,
    "vehicle": 4,
    "trip": 1,
    "stop_time_update": 2,
    "trip_id": 1,
    "route_id": 5,
    "arrival": 2,
    "departure": 3,
    "stop_id": 4,
    "delay": 1,
    "position": 2,
    "latitude": 1,
    "longitude": 2,
    "bearing": 3,
    "speed": 5,
}

# Protobuf wire types.
_VARINT, _FIXED64, _DELIMITED, _GROUP_START, _GROUP_END, _FIXED32 = range(6)
_MAX_VARINT_BYTES = 10

_ENTITIES_ARROW_TYPE = to_arrow_type(schemas.FEED_ENTITIES)

# Decoding uses many times the input size in memory, so limit the bytes decoded at once.
_DECODE_BATCH_BYTES = 2 << 20


class _Fields(NamedTuple):
    """Field occurrences sorted by byte offset. ``owner`` is the index of the parent message."""

    owner: np.ndarray
    tag: np.ndarray
    start: np.ndarray
    end: np.ndarray

    def take(self, selector: np.ndarray) -> "_Fields":
        return _Fields(*(column[selector] for column in self))


class _Batch:
    """Message bodies concatenated into one buffer for vectorized decoding."""

    def __init__(self, bodies: list[bytes]):
        sizes = np.array([len(body) for body in bodies], np.int64)
        padding = bytes(2 * _MAX_VARINT_BYTES)
        self.data = np.frombuffer(b"".join([*bodies, padding]), np.uint8)
        ends = np.cumsum(sizes)
        self.bodies = _Fields(
            np.arange(len(bodies)), np.zeros_like(ends), ends - sizes, ends
        )
        self.malformed = np.zeros(len(bodies), bool)

    def reject(self, positions: np.ndarray) -> None:
        """Mark the bodies containing these byte positions as malformed."""
        self.malformed[np.searchsorted(self.bodies.end, positions, side="right")] = True

    def varints(self, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Decode the varints at ``start`` and return their values and end offsets.

        An overlong varint gets an end offset past the last body.
        """
        value = np.zeros(len(start), np.int64)
        end = start.copy()
        active = np.arange(len(start))
        for shift in range(0, 7 * _MAX_VARINT_BYTES, 7):
            byte = self.data[end[active]]
            value[active] |= (byte & 0x7F).astype(np.int64) << shift
            end[active] += 1
            active = active[byte > 0x7F]
            if not active.size:
                break
        end[active] = len(self.data) - _MAX_VARINT_BYTES
        return value, end

    def fields(self, messages: _Fields) -> _Fields:
        """Parse the top-level fields of ``messages``."""
        parsed = [messages.take(slice(0))]
        open_groups = defaultdict(list)
        depth = np.zeros(len(messages.start), np.int64)
        active = np.flatnonzero(messages.start < messages.end)
        position = messages.start[active]
        while active.size:
            tag, start = self.varints(position)
            wire_type = tag & 7
            size = np.where(wire_type == _FIXED64, 8, 0) + np.where(
                wire_type == _FIXED32, 4, 0
            )
            is_varint = wire_type == _VARINT
            is_delimited = wire_type == _DELIMITED
            size[is_varint] = self.varints(start[is_varint])[1] - start[is_varint]
            size[is_delimited], start[is_delimited] = self.varints(start[is_delimited])
            remaining = messages.end[active] - start
            is_valid = (
                (tag >= 8)
                & (tag < 2**32)
                & (wire_type <= _FIXED32)
                & (size >= 0)
                & (size <= remaining)
            )
            # Groups are deprecated and their contents are skipped, but they must nest correctly.
            for i in np.flatnonzero(
                (wire_type == _GROUP_START) | (wire_type == _GROUP_END)
            ):
                group_stack = open_groups[active[i]]
                if wire_type[i] == _GROUP_START:
                    group_stack.append(tag[i] >> 3)
                elif not group_stack or group_stack.pop() != tag[i] >> 3:
                    is_valid[i] = False
                depth[active[i]] = len(group_stack)
            outside_groups = depth[active] == 0
            has_more = size < remaining
            is_valid &= has_more | outside_groups
            self.reject(position[~is_valid])
            current = _Fields(messages.owner[active], tag, start, start + size)
            parsed.append(current.take(is_valid & outside_groups))
            active = active[is_valid & has_more]
            position = current.end[is_valid & has_more]
        fields = _Fields(*map(np.concatenate, zip(*parsed)))
        return fields.take(np.argsort(fields.start, kind="stable"))

    def column(
        self, fields: _Fields, count: int, name: str, kind: pa.DataType
    ) -> pa.Array:
        """Decode one field of ``count`` messages into an Arrow array.

        If a singular field occurs more than once, messages are merged and the last scalar is kept.
        """
        wire_type = {pa.int32(): _VARINT, pa.float32(): _FIXED32}.get(kind, _DELIMITED)
        matches = fields.take(fields.tag == FIELD_NUMBERS[name] << 3 | wire_type)
        offsets = np.searchsorted(matches.owner, np.arange(count + 1)).astype(np.int32)
        absent = offsets[1:] == offsets[:-1]
        if pa.types.is_list(kind):
            items = matches._replace(owner=np.arange(len(matches.owner)))
            values = self.struct(
                items, np.zeros(len(matches.owner), bool), kind.value_type
            )
            return pa.ListArray.from_arrays(offsets, values, type=kind)
        if pa.types.is_struct(kind):
            return self.struct(matches, absent, kind)
        return self.scalars(matches, kind).take(pa.array(offsets[1:] - 1, mask=absent))

    def struct(
        self, messages: _Fields, absent: np.ndarray, kind: pa.StructType
    ) -> pa.Array:
        """Decode messages into a struct array, using ``absent`` as the null mask."""
        fields = self.fields(messages)
        children = [
            self.column(fields, len(absent), child.name, child.type) for child in kind
        ]
        return pa.StructArray.from_arrays(
            children, fields=list(kind), mask=pa.array(absent)
        )

    def scalars(self, fields: _Fields, kind: pa.DataType) -> pa.Array:
        """Decode int32, float or string field values."""
        if kind == pa.int32():
            return pa.array(self.varints(fields.start)[0].astype(np.int32))
        if kind == pa.float32():
            return pa.array(
                self.data[fields.start[:, None] + np.arange(4)].view("<f4").ravel()
            )
        # Split the buffer at every start and end offset; the odd-indexed slices are the values.
        offsets = np.concatenate(
            [[0], np.column_stack([fields.start, fields.end]).ravel()]
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        slices = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
        raw = slices.take(np.arange(1, len(slices), 2))
        try:
            return raw.cast(kind)
        except pa.ArrowInvalid:
            values = raw.to_pylist()
            decoded = [value.decode(errors="ignore") for value in values]
            self.reject(
                fields.start[[text.encode() != v for text, v in zip(decoded, values)]]
            )
            return pa.array(decoded, kind)


def decode_bodies(bodies: pa.Array) -> pa.Array:
    """Return each body's entity list, or null if the body is null or any part is malformed."""
    batch = _Batch([body or b"" for body in bodies.to_pylist()])
    entities = batch.column(
        batch.fields(batch.bodies), len(bodies), "entity", _ENTITIES_ARROW_TYPE
    )
    null_mask = batch.malformed | bodies.is_null().to_numpy(zero_copy_only=False)
    return entities.take(pa.array(np.arange(len(bodies)), mask=null_mask))


def _decode_in_runs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Decode a task's bodies in size-limited chunks. An oversized body gets its own chunk."""
    chunk, chunk_bytes = [], 0
    for bodies in batches:
        start = 0
        for i, size in enumerate(pc.binary_length(bodies).fill_null(0).to_pylist()):
            if chunk_bytes and chunk_bytes + size > _DECODE_BATCH_BYTES:
                yield decode_bodies(pa.concat_arrays([*chunk, bodies[start:i]]))
                chunk, start, chunk_bytes = [], i, 0
            chunk_bytes += size
        # A partial chunk takes as many iterations as a full one, so carry it into the next batch.
        chunk.append(bodies[start:])
    if chunk:
        yield decode_bodies(pa.concat_arrays(chunk))


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager:
    """Limit Arrow batches to about one decode chunk for jobs and streams started in this context.

    Otherwise a worker receives up to 64 MB of bodies while the previous batch is still in memory.
    """
    return default_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(_DECODE_BATCH_BYTES)}
    )


def with_entities(feed_blobs: DataFrame) -> DataFrame:
    """Keep fetches with a non-empty body and add the ``entity`` list (null if malformed)."""
    decode_udf = F.arrow_udf(_decode_in_runs, schemas.FEED_ENTITIES)
    return feed_blobs.where(F.length("body") > 0).withColumn(
        "entity", decode_udf("body")
    )


def decode_polls(feed_blobs: DataFrame) -> DataFrame:
    """Decode every fetch into a poll.

    An empty body is treated as an empty message and a malformed body as a failed poll.
    """
    no_body_df = feed_blobs.where(F.coalesce(F.length("body"), F.lit(0)) == 0)
    empty_entities = F.when(
        F.col("body").isNotNull(), F.array().cast(schemas.FEED_ENTITIES)
    )
    polls = with_entities(feed_blobs).unionByName(
        no_body_df.withColumn("entity", empty_entities)
    )
    return polls.withColumnRenamed("blob_id", "poll_id")
