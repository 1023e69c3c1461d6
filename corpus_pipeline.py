"""Five-stage pipeline that converts raw documents into shuffled token shards.

    python corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage takes the session, the previous stage's output and the dataset directory. Its output is
checkpointed to shared storage, so losing an executor recomputes at most part of one stage. Each
checkpoint is deleted once the next stage has written its own.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delayline.llm.decontamination import drop_contaminated
from delayline.llm.frames import settling, select_preserving_columns
from delayline.llm.language import fit_language_model, with_language
from delayline.llm.mixing import mix_sources, compute_sampling_rates
from delayline.llm.near_duplicates import drop_near_duplicates
from delayline.llm.queries import read_corpus_table, token_digests
from delayline.llm.token_shards import write_token_shards
from delayline.session import build_session
from delayline.sources.scratch import cleanup_scratch, scratch_path, workspace

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on the corpus and drop the documents it cannot classify."""
    model = fit_language_model(docs)
    return select_preserving_columns(
        docs, lambda df: with_language(df, model).filter(~F.col("rejected"))
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (5-word shingle similarity >= 0.8), keeping the lowest ID per group."""
    return drop_near_duplicates(docs)


def remove_benchmark_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or edited copy of a benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size."""
    return select_preserving_columns(
        docs, lambda df: mix_sources(df, compute_sampling_rates(df))
    )


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write token shards, to a scratch directory by default, and return per-document digests.

    Documents are not sorted, since that would undo the shuffle and make repeated copies adjacent.
    """
    output_dir = output or scratch_path(spark, "tokens")
    return token_digests(write_token_shards(docs, output_dir, order_by=()))


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each),
    ("decontamination", remove_benchmark_copies),
    ("mixing", balance_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run ``PIPELINE_STAGES`` on a dataset's documents, writing shards to ``output`` if given."""
    *selection_stages, (stage_name, write_stage) = PIPELINE_STAGES
    output_dir = output or scratch_path(spark, "tokens")
    with workspace(spark, stage_name):
        return write_stage(
            spark, _run_stages(spark, selection_stages, sf_dir), sf_dir, output_dir
        )


def _run_stages(
    spark: SparkSession, stages: Sequence[tuple[str, Stage]], sf_dir: str
) -> DataFrame:
    """Run ``stages`` in order and return the last checkpoint, deleting the earlier ones."""
    if not stages:
        return read_corpus_table(spark, sf_dir)
    *upstream_stages, (stage_name, stage) = stages
    with settling(spark, stage_name) as checkpoint:
        return checkpoint(
            stage(spark, _run_stages(spark, upstream_stages, sf_dir), sf_dir)
        )


def main() -> None:
    """Run the pipeline from the command line and print the document and token counts."""
    parser = argparse.ArgumentParser(
        description="Turn documents into shuffled token shards."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the shards")
    args = parser.parse_args()
    spark = build_session("corpus-pipeline")
    try:
        digests = run(spark, args.data_dir, args.output)
        digests.agg(
            F.count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
        ).show()
    finally:
        cleanup_scratch(spark)
        spark.stop()


if __name__ == "__main__":
    main()
