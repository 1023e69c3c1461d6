"""Queries that run each corpus operator on a dataset's full tables, with one result per row.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html). Output files are written to the
application's scratch directory and read back from there.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from delayline.llm.decontamination import with_benchmark_matches
from delayline.llm.interpolation import score_documents
from delayline.llm.language import fit_language_model, with_language
from delayline.llm.line_rules import clean_lines
from delayline.llm.minmax_hash import SimilarityConfig
from delayline.llm.mixing import mix_sources, compute_sampling_rates
from delayline.llm.near_duplicates import find_duplicate_groups
from delayline.llm.quality_model import fit_quality_model, with_quality_score
from delayline.llm.secret_scan import with_secrets
from delayline.llm.token_shards import TokenShards, write_token_shards
from delayline.llm.warc import write_archive
from delayline.sources.scratch import scratch_path
from delayline.sources.tables import table_path

# DuckDB reference implementations of two of the queries, used by the tests to verify results.
ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest,
           CASE WHEN strlen(html) >= 100
                THEN nullif(min(page_id) OVER (PARTITION BY html), page_id) END AS refers_to
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM payloads
"""
NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS w
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(CASE WHEN len(w) < 2 THEN w
        ELSE [w[i] || ' ' || w[i + 1] FOR i IN range(1, len(w))] END) AS shingle
    FROM words
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM words LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 80 * (a.n + b.n - common)
), reach AS (
    SELECT doc_id, doc_id AS reached FROM sizes
    UNION
    SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a table from a dataset directory without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, table_name))


def _in_fold(fold: int, num_folds: int) -> Column:
    """Check whether a document is in ``fold``, using a CRC32 split that other tools can reproduce."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold


def token_digests(shards: TokenShards) -> DataFrame:
    """Return each stored document's token stream offset, token count and token id checksum."""
    stored_docs = shards.documents(packed=True)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token ids as wavelet-matrix shards and return a digest of each stored document."""
    docs = read_corpus_table(spark, data_dir)
    return token_digests(write_token_shards(docs, scratch_path(spark, "tokens")))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages as seekable WARC bundles and return metadata for each stored record."""
    pages = read_corpus_table(spark, data_dir, "pages")
    records = write_archive(pages, scratch_path(spark, "archive")).records()
    return records.select(
        "page_id",
        F.coalesce(F.length("payload"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), "payload_digest").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Score every document's quality, holding out one fifth of the labels for evaluation."""
    docs = read_corpus_table(spark, data_dir)
    is_held_out = _in_fold(0, 5)
    model = fit_quality_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    scored = with_quality_score(docs, model)
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", predicted)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, with one quarter held out for evaluation."""
    docs = read_corpus_table(spark, data_dir)
    is_held_out = _in_fold(2, 4)
    predictions = with_language(docs, fit_language_model(docs.filter(~is_held_out)))
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and report the span of the best match.

    ``copies`` lists every matched item with its score and span, best match first.
    """
    docs, benchmark = (
        read_corpus_table(spark, data_dir, t) for t in ("documents", "benchmark")
    )
    best_match = F.get("copies", 0)
    return with_benchmark_matches(docs, benchmark).select(
        "doc_id",
        (F.size("copies") > 0).alias("contaminated"),
        F.size("copies").alias("n_items"),
        best_match.item_id.alias("item_id"),
        F.coalesce(best_match.score, F.lit(0.0)).alias("score"),
        best_match.start.alias("span_start"),
        best_match.end.alias("span_end"),
        "copies",
    )


def cleaned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each document line by line and return the keep/drop decision with its metrics."""
    return clean_lines(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_navigation_lines",
        "n_boilerplate_lines",
        "n_punctuation_lines",
        "lost_share",
        F.length("clean_text").alias("clean_chars"),
    )


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one shuffled epoch, weighting each source by the square root of its size."""
    docs = read_corpus_table(spark, data_dir)
    return mix_sources(docs, compute_sampling_rates(docs))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on the corpus, with one fifth held out."""
    return score_documents(read_corpus_table(spark, data_dir), ~_in_fold(1, 5)).select(
        "doc_id",
        (~F.col("is_training")).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        F.col("unigram_score").alias("base_score"),
        "score",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose word bigram sets have a Jaccard similarity of at least 0.8."""
    return find_duplicate_groups(
        read_corpus_table(spark, data_dir), SimilarityConfig(shingle_words=2)
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end`` and hash the list of known-pattern spans."""

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.concat_ws(",", formatted)

    def count_secrets(kind: str) -> Column:
        matching_spans = F.filter("secrets", lambda span: span.kind == kind)
        return F.size(matching_spans).cast("bigint").alias(f"n_{kind}")

    known_pattern_spans = F.filter("secrets", lambda span: span.kind != "random")
    return with_secrets(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *map(count_secrets, ("assign", "access", "hex")),
        F.sha2(format_spans(known_pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        count_secrets("random"),
    )
