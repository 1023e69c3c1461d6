"""Mix sources to target weights using Poisson resampling.

Each source's sampling rate is its target size divided by its current size. A document's copy count
is Poisson distributed with that mean, and is sampled by evaluating the inverse CDF at a hash of the
document. This avoids collecting or ranking any source and keeps task retries deterministic.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delayline.llm.frames import (
    let,
    private_name,
    array_cumsum,
    checkpoint_to_storage,
    uniform,
)
from delayline.operators.joins import lookup_join, repartition_by_keys

_COPIES_PER_TASK = 1000


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    exponent: float = 0.5,
    epochs: float = 1.0,
    size: Column | None = None,
) -> DataFrame:
    """Compute the ``size``, ``target_weight`` and sampling ``rate`` of each ``source``.

    ``weights`` need not sum to 1, and unlisted sources get weight 0. If omitted, each source is
    weighted by its size to the power ``exponent``, which upsamples small sources. The mixture is
    ``epochs`` times as large as the corpus. ``size`` measures a document, by default in characters.

    Null is treated as a regular source. The weight of a source of size 0 is redistributed to the
    others.
    """
    if epochs < 0 or any(weight < 0 for weight in (weights or {}).values()):
        raise ValueError("Weights and epochs must not be negative.")
    source_size = F.coalesce(
        F.sum(F.length("text") if size is None else size), F.lit(0)
    )
    raw_weight = F.pow("size", exponent) if weights is None else _source_weight(weights)
    sources = checkpoint_to_storage(
        docs.groupBy("source").agg(source_size.alias("size")), "sources"
    )
    weighted_sources = sources.withColumn(
        "wish", F.when(F.col("size") > 0, raw_weight).otherwise(0.0)
    )
    total_size, total_weight = weighted_sources.agg(
        F.sum("size"), F.sum("wish")
    ).first()
    target_weight = F.col("wish") / (total_weight or 1.0)
    rate = F.coalesce(
        F.try_divide(target_weight * (epochs * float(total_size or 0)), "size"),
        F.lit(0.0),
    )
    return weighted_sources.select(
        "source", "size", target_weight.alias("target_weight"), rate.alias("rate")
    )


def _source_weight(weights: Mapping[str | None, float]) -> Column:
    names = [name for name in weights if name is not None]
    weight_map = F.map_from_arrays(
        F.lit(names).cast("array<string>"),
        F.lit([float(weights[name]) for name in names]).cast("array<double>"),
    )
    weight = F.coalesce(F.try_element_at(weight_map, F.col("source")), F.lit(0.0))
    return F.when(F.col("source").isNull(), float(weights.get(None, 0))).otherwise(
        weight
    )


def poisson_table(mean: Column) -> Column:
    """Build a Poisson CDF table of ``cumulative`` probabilities starting at the count ``least``.

    Ten standard deviations on each side cover all the mass to double precision. Terms are computed
    from the ratios of consecutive probabilities, because ``exp(-mean)`` underflows for large means.
    """
    half_width = 10 * F.sqrt(mean) + 10
    min_count = F.greatest(F.floor(mean - half_width), F.lit(0))
    log_ratios = F.transform(
        F.sequence(min_count + 1, F.ceil(mean + half_width)), lambda k: F.log(mean / k)
    )
    terms = F.concat(
        F.lit([1.0]), F.transform(array_cumsum(log_ratios, "double"), F.exp)
    )
    cdf = let(
        array_cumsum(terms, "double"),
        lambda sums: F.transform(
            sums, lambda partial_sum: partial_sum / F.element_at(sums, -1)
        ),
    )
    return F.struct(
        min_count.alias("least"),
        F.when(mean > 0, cdf).otherwise(F.lit([1.0])).alias("cumulative"),
    )


def poisson_quantile(cdf_table: Column, probability: Column) -> Column:
    """Return the smallest count whose cumulative probability exceeds ``probability``."""
    return cdf_table["least"] + F.size(
        F.filter(cdf_table["cumulative"], lambda p: p <= probability)
    )


def mix_sources(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Resample each document at the ``rate`` of its ``source``, and shuffle all copies globally.

    Sets the columns ``rate``, ``copies``, ``copy`` (zero-based) and ``shuffle_key``, and sorts by
    that key. Sampling depends on ``seed`` and ``doc_id``, or the text if the id is null, so
    duplicate rows get the same copy count. Null and empty texts are sampled normally. A source
    without a rate produces no rows, as does an empty input. Other columns are preserved.
    """
    params_col, hash_col, chunk_start_col = map(
        private_name, ("plan", "identity", "run")
    )
    sampling_params = F.struct(
        "rate", poisson_table(F.col("rate")).alias("table")
    ).alias(params_col)
    cdf_tables = checkpoint_to_storage(
        rates.select("source", sampling_params), "poisson-tables"
    )
    fallback_text = F.when(F.col("doc_id").isNull(), F.col("text"))
    num_copies = poisson_quantile(F.col(params_col)["table"], uniform(hash_col))
    chunks = (
        lookup_join(docs, cdf_tables, ["source"], "inner", nulls_match=True)
        .withColumn(hash_col, F.xxhash64(F.lit(seed), "doc_id", fallback_text))
        .withColumns({"rate": F.col(params_col)["rate"], "copies": num_copies})
        .drop(params_col)
        .withColumn(
            chunk_start_col, _explode_range(F.lit(0), F.col("copies"), _COPIES_PER_TASK)
        )
    )
    if not rates.filter(F.col("rate") > _COPIES_PER_TASK).isEmpty():
        # Repartition to avoid skew: one task would generate all copies of a tiny, heavily weighted source.
        chunks = repartition_by_keys(chunks, [hash_col, chunk_start_col])
    chunk_end = F.least(F.col(chunk_start_col) + _COPIES_PER_TASK, F.col("copies"))
    return (
        chunks.withColumn("copy", _explode_range(F.col(chunk_start_col), chunk_end))
        .withColumn("shuffle_key", F.xxhash64(hash_col, "copy"))
        .drop(hash_col, chunk_start_col)
        .orderBy("shuffle_key")
    )


def _explode_range(start: Column, stop: Column, step: int = 1) -> Column:
    return F.explode(F.when(start < stop, F.sequence(start, stop - 1, F.lit(step))))
