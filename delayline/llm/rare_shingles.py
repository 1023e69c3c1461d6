"""Split large candidate groups of texts that overlap heavily but are not near duplicates.

Texts that share a long passage hash to the same buckets, where comparing all pairs is quadratic.
If each set is sorted rarest shingle first, two similar sets must overlap in their prefixes, since
every shingle before their first common one lowers their similarity. These are the prefix and
positional filters from Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection"
(2008). They have no false negatives, and the shared passage's shingles sort last and are pruned.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from delayline.llm.frames import checkpoint_to_storage, with_struct_fields
from delayline.llm.minmax_hash import SimilarityConfig
from delayline.llm.text import as_lists, lengths_to_offsets, make_text_udf
from delayline.operators.joins import lookup_join


def rare_shingle_groups(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return (``group``, ``doc_id``, ``rank``) rows such that any two similar texts share a group.

    A higher rank means a text can differ more from another and still meet the similarity threshold.
    """

    def compute_shingles(batch: pa.Array) -> pa.Array:
        shingle_sets = config.shingle_sets(batch)
        sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
        shingle_lists = as_lists(
            np.concatenate(shingle_sets).view(np.int64), lengths_to_offsets(sizes)
        )
        return pa.StructArray.from_arrays([sizes, shingle_lists], ["size", "set"])

    shingled = with_struct_fields(
        texts, make_text_udf(compute_shingles, "size long, set array<long>")("text")
    )
    shingles = shingled.select("doc_id", "size", F.explode("set").alias("group"))
    shared_shingles = shingles.groupBy("group").count().filter(F.col("count") > 1)

    min_percent = config.min_percent
    size = F.col("size")
    remaining = F.col("left")
    frequency_window = Window.partitionBy("doc_id").orderBy(F.desc("count"), "group")
    slack = (100 - min_percent) * size - (100 + min_percent) * (size - remaining)
    prefixes = checkpoint_to_storage(
        lookup_join(
            shingles,
            checkpoint_to_storage(shared_shingles, "shared-shingles"),
            ["group"],
            "inner",
        )
        .withColumn("left", F.row_number().over(frequency_window).cast("long"))
        .filter(100 * remaining >= min_percent * size)
        .select("group", "doc_id", slack.alias("rank")),
        "prefixes",
    )
    max_ranks = prefixes.groupBy("group").agg(F.max("rank").alias("best"))
    return (
        lookup_join(prefixes, max_ranks, ["group"])
        .filter(F.col("rank") + F.col("best") >= 0)
        .drop("best")
    )
