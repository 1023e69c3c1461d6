"""Map-side partial aggregation over bounded chunks, without a shuffle or a full partition sort."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Sized to span many polls of a large network; a single Arrow batch holds only a few.
CHUNK_BYTES = 16 << 20


def per_chunk(
    rows: DataFrame,
    reduce: Callable[[pa.Table], pa.Table],
    schema: StructType,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``reduce`` to each partition's Arrow batches in chunks of about ``chunk_bytes``.

    A key may span any number of chunks, so a later step must combine the partial results.
    """

    def reduce_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for batch in filter(len, batches):
            buffer.append(batch)
            buffered_bytes += batch.nbytes
            if buffered_bytes >= chunk_bytes:
                yield from reduce(pa.Table.from_batches(buffer)).to_batches()
                buffer, buffered_bytes = [], 0
        if buffer:
            yield from reduce(pa.Table.from_batches(buffer)).to_batches()

    return rows.mapInArrow(reduce_chunks, schema)
