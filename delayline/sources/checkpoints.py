"""Helpers for inspecting Structured Streaming checkpoints."""

import json

from pyspark.sql import SparkSession

from delayline.sources import files


def is_first_run(spark: SparkSession, checkpoint: str) -> bool:
    """Return True if no stream has started from this checkpoint yet."""
    return not files.exists(spark, files.join(checkpoint, "offsets"))


def watermark_millis(spark: SparkSession, checkpoint: str, batch_id: int) -> int | None:
    """Return a micro-batch's watermark, or None if its offset log entry has been purged."""
    path = files.join(checkpoint, "offsets", str(batch_id))
    if not files.exists(spark, path):
        return None
    _version, metadata, *_offsets = files.read_text(spark, path).splitlines()
    return json.loads(metadata)["batchWatermarkMs"]


def validate_output_folder(
    spark: SparkSession, checkpoint: str, output_dir: str
) -> None:
    """Raise ValueError if a new stream would append to a non-empty directory.

    Batch ids start at 0 for every checkpoint, and a sink skips ids it has already committed, so
    the new stream's first batches would be silently dropped.
    """
    if is_first_run(spark, checkpoint) and files.children(spark, output_dir):
        raise ValueError(
            f"{output_dir} has content that was not written from {checkpoint}."
        )
