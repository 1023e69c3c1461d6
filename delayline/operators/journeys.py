"""Earliest-arrival search over timed hops, with unlimited transfers.

Hops are partitioned into blocks of bounded size, and each block is indexed once as integer arrays.
Each iteration relaxes hops to convergence within every block that has updates, then propagates
improved arrival times to the other blocks serving those stops. The iteration count depends on how
often an optimal journey crosses blocks, not on its hop count. Each iteration materializes only the
arrivals it improved.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delayline.operators.joins import lookup_join, repartition_by_keys
from delayline.session import register_pickle_by_value
from delayline.sources.scratch import materialize, workspace

register_pickle_by_value(__name__)

# Each departure packs the stop index into the high 32 bits and the time into the low 32 bits.
# Departures are sorted; targets and arrivals are parallel arrays in the same order.
_BLOCK_SCHEMA = (
    "block long, stops array<string>, departures array<long>, targets array<int>,"
    " arrivals array<int>"
)
_CANDIDATE_ARRIVAL_SCHEMA = "stop_id string, arrival_seconds int, found_in long"
_UNREACHABLE = 2**31 - 1


def earliest_arrivals(
    hops: DataFrame, origins: DataFrame, block_hops: int = 250_000
) -> DataFrame:
    """Return the minimum ``arrival_seconds`` for each ``stop_id`` reachable from ``origins``.

    ``origins`` has the same two columns. A hop of ``trip_id`` leaves ``stop_id`` at ``departs``
    and reaches ``next_stop_id`` at ``arrives``. It is usable if its stop is reached by ``departs``.
    """
    with workspace(hops.sparkSession, "earliest-arrivals") as persist_result:
        return persist_result(_relax_until_converged(hops, origins, block_hops))


def _relax_until_converged(
    hops: DataFrame, origins: DataFrame, block_hops: int
) -> DataFrame:
    sentinel_block = F.lit(-1).cast("long")
    improved = materialize(
        _min_arrival_per_stop(origins.withColumn("found_in", sentinel_block)),
        "arrivals",
    )
    (earliest_start,) = improved.agg(F.min("arrival_seconds")).first()
    blocks = materialize(
        _build_blocks(hops.filter(F.col("departs") >= earliest_start), block_hops),
        "hops",
    )
    block_stops = blocks.select("block", F.posexplode("stops").alias("stop", "stop_id"))
    all_arrivals = improved
    while True:
        updates = (
            lookup_join(block_stops, improved, ["stop_id"], "inner")
            .filter(F.col("block") != F.col("found_in"))
            .groupBy("block")
            .agg(F.collect_list(F.struct("stop", "arrival_seconds")).alias("news"))
        )
        if updates.isEmpty():
            return _min_arrival_per_stop(all_arrivals).drop("found_in")
        candidates = repartition_by_keys(
            blocks.join(updates, "block"), ["block"]
        ).mapInArrow(_relax_blocks, _CANDIDATE_ARRIVAL_SCHEMA)
        known_arrivals = all_arrivals.select("stop_id", "arrival_seconds").toDF(
            "known", "by"
        )
        is_dominated = (F.col("stop_id") == F.col("known")) & (
            F.col("by") <= F.col("arrival_seconds")
        )
        improved = materialize(
            _min_arrival_per_stop(candidates).join(
                known_arrivals, is_dominated, "left_anti"
            ),
            "arrivals",
        )
        all_arrivals = all_arrivals.unionByName(improved)


def _min_arrival_per_stop(candidates: DataFrame) -> DataFrame:
    return candidates.groupBy("stop_id").agg(
        F.min("arrival_seconds").alias("arrival_seconds"),
        F.min_by("found_in", "arrival_seconds").alias("found_in"),
    )


def _build_blocks(hops: DataFrame, block_hops: int) -> DataFrame:
    # Sorting by trip keeps each trip, and usually each agency, within a few blocks.
    hop_cols = ["trip_id", "departs", "stop_id", "arrives", "next_stop_id"]
    block_id = F.expr(f"monotonically_increasing_id() div {block_hops}")
    hops_with_block = (
        hops.select(*hop_cols)
        .orderBy(*hop_cols)
        .withColumn("block", block_id)
        .drop("trip_id")
    )
    return hops_with_block.groupBy("block").applyInArrow(_index_block, _BLOCK_SCHEMA)


def _index_block(hops: pa.Table) -> pa.Table:
    endpoints = pa.concat_arrays(
        [*hops["stop_id"].chunks, *hops["next_stop_id"].chunks]
    )
    stops = endpoints.dictionary_encode()
    sources, targets = stops.indices.to_numpy().reshape(2, -1)
    departures = (sources.astype(np.int64) << 32) + hops["departs"].to_numpy()
    order = np.argsort(departures)
    arrays = {
        "stops": stops.dictionary,
        "departures": departures[order],
        "targets": targets[order],
        "arrivals": hops["arrives"].to_numpy()[order],
    }
    list_arrays = {
        name: pa.ListArray.from_arrays([0, len(values)], values)
        for name, values in arrays.items()
    }
    return pa.table({"block": hops["block"][:1], **list_arrays})


def _relax_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in (block for batch in batches for block in batch.to_struct_array()):
        stops = block["stops"].values
        updates = block["news"].values
        initial_times = np.full(len(stops), _UNREACHABLE, np.int32)
        initial_times[updates.field("stop").to_numpy()] = updates.field(
            "arrival_seconds"
        ).to_numpy()
        hops = (
            block[name].values.to_numpy()
            for name in ("departures", "targets", "arrivals")
        )
        best_times = _relax_hops(initial_times.copy(), *hops)
        improved_idx = np.flatnonzero(best_times < initial_times)
        columns = [
            stops.take(improved_idx),
            best_times[improved_idx],
            pa.repeat(block["block"], len(improved_idx)),
        ]
        yield pa.record_batch(columns, ["stop_id", "arrival_seconds", "found_in"])


def _relax_hops(
    best_times: np.ndarray,
    departures: np.ndarray,
    targets: np.ndarray,
    arrivals: np.ndarray,
) -> np.ndarray:
    """Update ``best_times`` in place until no hop improves an arrival time.

    Each hop is relaxed at most once, so the work is linear.
    """
    visited_start = np.searchsorted(departures, np.arange(1, len(best_times) + 1) << 32)
    frontier = np.flatnonzero(best_times < _UNREACHABLE)
    while frontier.size:
        first_reachable = np.searchsorted(
            departures, (frontier << 32) + best_times[frontier]
        )
        counts = visited_start[frontier] - first_reachable
        visited_start[frontier] = first_reachable
        hops = np.arange(counts.sum()) + np.repeat(
            first_reachable - (np.cumsum(counts) - counts), counts
        )
        improving_hops = hops[arrivals[hops] < best_times[targets[hops]]]
        np.minimum.at(best_times, targets[improving_hops], arrivals[improving_hops])
        frontier = np.unique(targets[improving_hops]).astype(np.int64)
    return best_times
