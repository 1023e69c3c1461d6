"""Near-duplicate detection using LSH banding over min-max hash signatures.

1. Deduplicate texts with identical shingle sets, keeping one representative.
2. Form candidate groups from representatives that share a band and pass the signature check.
3. Verify the matches within each candidate group on the full shingle sets.

Only step 3 shuffles texts, and only those in a candidate group. Steps 2 and 3 never enumerate
pairs, so a duplicate cluster of any size costs about as much as its members would separately. A
large bucket or candidate group that is not such a cluster is split further by its rare shingles,
which loses no matches.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delayline.llm.frames import (
    private_name,
    checkpoint_to_storage,
    settling,
    with_struct_fields,
    select_preserving_columns,
)
from delayline.llm.linking import link_within_groups, merge_groups
from delayline.llm.minmax_hash import SKETCH_SCHEMA, SimilarityConfig
from delayline.llm.rare_shingles import rare_shingle_groups
from delayline.llm.sieve import build_bloom_filter
from delayline.llm.text import make_text_udf
from delayline.operators.joins import lookup_join


def find_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_rows: int = 1000,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in a connected component of similar texts, and that document
    is the one kept. Each task compares about ``block_rows`` documents at a time.

    Null texts and texts without words have no shingles and match nothing. Duplicate rows get the
    same results. If a few different texts share an id, the near duplicates of each are linked to
    it. A row with a null id is assigned to a document with an identical shingle set, or else is
    kept with a null component. Empty input produces no rows. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    sketch_udf = make_text_udf(similarity.sketch, SKETCH_SCHEMA)
    sketches = checkpoint_to_storage(
        with_struct_fields(texts, sketch_udf("text")).drop("text"), "sketches"
    )
    unique_sketches = checkpoint_to_storage(
        _deduplicate_sketches(sketches), "originals"
    )
    with settling(docs.sparkSession, "families") as checkpoint:
        candidate_groups = checkpoint(
            _find_candidate_groups(unique_sketches, texts, similarity, block_rows)
        )
    with settling(docs.sparkSession, "linked") as checkpoint:
        components = checkpoint(
            _verify_candidates(candidate_groups, texts, similarity, block_rows)
        )

    min_ids = components.groupBy("component").agg(F.min("doc_id").alias("least"))
    labelled = lookup_join(
        unique_sketches, lookup_join(components, min_ids, ["component"]), ["doc_id"]
    )
    min_id_by_digest = labelled.select(
        "digest", F.coalesce("least", "doc_id").alias("least")
    )
    component_id = F.coalesce("least", "doc_id")
    return lookup_join(sketches, min_id_by_digest, ["digest"]).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        F.col("doc_id").eqNullSafe(component_id).alias("kept"),
    )


def _find_candidate_groups(
    unique_sketches: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    block_rows: int,
) -> DataFrame:
    """Assign a ``group`` to each document whose signature is similar to another in its LSH buckets."""
    payload_bytes = F.lit(similarity.signature_bytes).alias("bytes")

    def regroup(doc_ids: DataFrame) -> DataFrame:
        return rare_shingle_groups(_with_texts(doc_ids, texts), similarity).select(
            "*", payload_bytes
        )

    bucket = F.explode("bands").alias("group")
    buckets = unique_sketches.select(
        bucket, "doc_id", F.lit(0).alias("rank"), payload_bytes
    )
    signatures = unique_sketches.select("doc_id", F.col("signature").alias("payload"))
    components = link_within_groups(
        buckets, signatures, similarity.by_signatures, block_rows, regroup
    )
    return components.withColumnRenamed("component", "group")


def _verify_candidates(
    candidate_groups: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    block_rows: int,
) -> DataFrame:
    """Assign a ``component`` to each candidate whose full shingle set is similar to another in its group."""
    candidates = _with_texts(candidate_groups, texts)

    def regroup(doc_ids: DataFrame) -> DataFrame:
        # Texts are expensive to shuffle, so merge overlapping groups to send each text to only one.
        groups = rare_shingle_groups(_with_texts(doc_ids, candidates), similarity)
        return merge_groups(groups).join(candidates.select("doc_id", "bytes"), "doc_id")

    members = candidates.select("group", "doc_id", F.lit(0).alias("rank"), "bytes")
    payloads = candidates.select("doc_id", F.col("text").alias("payload"))
    return link_within_groups(
        members, payloads, similarity.by_sets, block_rows, regroup
    )


def _with_texts(doc_ids: DataFrame, texts: DataFrame) -> DataFrame:
    """Join each id to its distinct ``text`` values and add their size in ``bytes``."""
    joined = (
        texts.select("doc_id", "text")
        .filter(_id_prefilter(doc_ids))
        .join(doc_ids, "doc_id")
    )
    return checkpoint_to_storage(
        _deduplicate_texts(joined).withColumn("bytes", F.octet_length("text")),
        "suspects",
    )


def _deduplicate_texts(docs: DataFrame) -> DataFrame:
    """Keep one row per distinct (``doc_id``, ``text``) pair."""
    digest_col = private_name("digest")
    hashed_docs = docs.withColumn(digest_col, F.sha2("text", 256))
    return hashed_docs.dropDuplicates(["doc_id", digest_col]).drop(digest_col)


def _id_prefilter(doc_ids: DataFrame) -> Column:
    """Build a Bloom filter predicate for ``doc_ids`` to avoid shuffling unrelated texts.

    A few false positives may pass.
    """
    key = F.xxhash64(F.col("doc_id").cast("bigint"))
    return build_bloom_filter(doc_ids, key).passes(key)


def _deduplicate_sketches(sketches: DataFrame) -> DataFrame:
    """Keep one sketch per distinct shingle set, with its smallest ``doc_id``."""
    sketch_aggs = (F.any_value(name).alias(name) for name in ("bands", "signature"))
    valid_sketches = sketches.filter(
        (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
    )
    return valid_sketches.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), *sketch_aggs
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one unmodified copy of each row of ``docs`` that ``find_duplicate_groups`` keeps.

    Different texts that share an id are kept or dropped together. Rows with a null id are
    deduplicated by exact text.
    """
    with settling(docs.sparkSession, "duplicates") as checkpoint:
        grouped_by_id = find_duplicate_groups(docs, similarity).groupBy("doc_id")
        id_stats = grouped_by_id.agg(
            F.bool_and("kept").alias("kept"), F.count("*").alias("rows")
        )
        affected_ids = checkpoint(id_stats.filter(~F.col("kept") | (F.col("rows") > 1)))
    is_affected = _id_prefilter(affected_ids)

    def deduplicate(df: DataFrame) -> DataFrame:
        dropped_ids = affected_ids.filter(~F.col("kept"))
        retained_docs = df.filter(is_affected).join(dropped_ids, "doc_id", "left_anti")
        return df.filter(~is_affected).unionByName(_deduplicate_texts(retained_docs))

    return select_preserving_columns(docs, deduplicate)
