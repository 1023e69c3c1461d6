"""Read and write binary files on shared storage from Spark tasks.

File names include a content hash, and files are moved into place only once fully written, so task
retries are idempotent. Readers discover the files through a table committed by Spark.
"""

import hashlib
import re
import uuid
from urllib.parse import quote

from pyarrow import NativeFile, fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from delayline.sources import files


def folder_uri(spark: SparkSession, folder: str) -> str:
    """Return the URI that tasks use to access a folder."""
    return quote(
        re.sub("^s3[an]:", "s3:", files.qualify_path(spark, folder)), safe="/:@"
    )


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create a folder for task output and return its URI. An existing folder must be empty."""
    if files.children(spark, folder):
        raise FileExistsError(f"{folder} already has content.")
    files.make_folder(spark, folder)
    return folder_uri(spark, folder)


def write_file(uri: str, file_index: int, suffix: str, content: bytes) -> str:
    """Write one of the current task's output files to the folder at ``uri`` and return its name."""
    digest = hashlib.sha256(content).hexdigest()[:16]
    file_name = (
        f"{TaskContext.get().partitionId():06d}-{file_index:04d}-{digest}{suffix}"
    )
    filesystem, folder = fs.FileSystem.from_uri(uri)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.partial"
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    filesystem.move(temp_path, f"{folder}/{file_name}")
    return file_name


def open_file(uri: str, file_name: str) -> NativeFile:
    """Open a file in the folder at ``uri`` for random-access reads."""
    filesystem, folder = fs.FileSystem.from_uri(uri)
    return filesystem.open_input_file(f"{folder}/{file_name}")


def repartition_file_list(file_list: DataFrame) -> DataFrame:
    """Distribute files evenly across tasks. Spark would otherwise partition by the list's small size."""
    num_partitions = int(
        file_list.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return file_list.repartition(num_partitions)
