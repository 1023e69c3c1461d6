"""Link similar members within groups without enumerating pairs or loading a whole group in memory.

Each group is hash-partitioned into blocks, and a few anchor members are replicated to every block.
Within a block, a graph traversal compares each member only with unvisited members. If all members
are near duplicates, this takes linear time and the anchors connect the blocks. Unmatched members
(those still outside the group's largest component) are then compared against every block. No edge
that would merge two components is missed, and the cost is the group size times the number of
unmatched members. For groups with many unmatched members, the caller can supply finer groups.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delayline.llm.frames import checkpoint_to_storage
from delayline.llm.text import lengths_to_offsets, rebatch
from delayline.operators.components import connected_components
from delayline.operators.joins import lookup_join

# Takes an array of payloads and returns a function that flags the candidate rows similar to a given row.
SimilarityMeasure = Callable[[pa.Array], Callable[[int, np.ndarray], np.ndarray]]

_BLOCK_BYTES = 4 << 20
_ANCHORS = 8
_EDGES_PER_TASK = 1_000_000


def link_within_groups(
    members: DataFrame,
    payloads: DataFrame,
    measure: SimilarityMeasure,
    block_rows: int,
    regroup: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Assign a ``component`` to each ``doc_id`` that is similar to another member of its groups.

    ``members`` has one row per (``group``, ``doc_id``), where ``bytes`` is the size of the matching
    row in ``payloads`` (``doc_id``, ``payload``). The member with the highest ``rank`` is always an
    anchor. Blocks hold about ``block_rows`` members, or fewer if payloads are large. ``regroup``
    receives the document ids from all groups with more than one block of unmatched members, and
    returns new group memberships for them.
    """
    members_with_stats = checkpoint_to_storage(
        _with_group_stats(members, block_rows), "placed"
    )
    is_anchor = (F.col("doc_id") == F.col("leader")) | (
        _assigned_block("size") < _ANCHORS
    )
    blocks = F.when(is_anchor, _all_blocks("blocks")).otherwise(
        F.array(_assigned_block("blocks"))
    )
    edges = _build_edges(
        _replicate_to_tiles(members_with_stats, F.array(F.lit(0)), blocks),
        payloads,
        measure,
    )
    components = _find_components(edges)

    multi_block_members = members_with_stats.filter(F.col("blocks") > 1)
    if multi_block_members.isEmpty():
        return components
    unresolved = checkpoint_to_storage(
        _groups_with_unmatched_members(multi_block_members, components), "unsettled"
    )
    if unresolved.isEmpty():
        return components
    needs_regroup = F.col("stray_blocks") > 1
    if regroup and not unresolved.filter(needs_regroup).isEmpty():
        regrouped = regroup(
            unresolved.filter(needs_regroup).select("doc_id").distinct()
        )
        edges = edges.union(
            link_within_groups(regrouped, payloads, measure, block_rows)
        )
        unresolved = unresolved.filter(~needs_regroup)
    unmatched_tiles = _replicate_to_tiles(
        unresolved.filter("is_stray"),
        F.array(_assigned_block("stray_blocks")),
        _all_blocks("blocks"),
    )
    member_tiles = _replicate_to_tiles(
        unresolved, _all_blocks("stray_blocks"), F.array(_assigned_block("blocks"))
    )
    return _find_components(
        edges.union(
            _build_edges(unmatched_tiles.union(member_tiles), payloads, measure)
        )
    )


def merge_groups(members: DataFrame) -> DataFrame:
    """Merge groups that share a member, so each ``doc_id`` belongs to at most one group."""
    leaders = members.groupBy("group").agg(F.min("doc_id").alias("dst"))
    edges = lookup_join(members, leaders, ["group"]).select(
        F.col("doc_id").alias("src"), "dst"
    )
    components = _find_components(
        checkpoint_to_storage(
            edges.filter(F.col("src") != F.col("dst")).distinct(), "edges"
        )
    )
    ranks = members.groupBy("doc_id").agg(F.max("rank").alias("rank"))
    return components.withColumnRenamed("component", "group").join(ranks, "doc_id")


def _assigned_block(count_col: str) -> Column:
    return F.pmod(F.xxhash64(F.lit(count_col), "group", "doc_id"), F.col(count_col))


def _all_blocks(count_col: str) -> Column:
    return F.sequence(F.lit(0), F.col(count_col) - 1)


def _with_group_stats(members: DataFrame, block_rows: int) -> DataFrame:
    """Add each group's ``size``, ``leader`` and ``blocks`` to its members, dropping singletons."""
    size = F.count("*")
    blocks_by_bytes = F.least(F.sum("bytes") / _BLOCK_BYTES, size / _ANCHORS)
    group_stats = members.groupBy("group").agg(
        size.alias("size"),
        F.max_by("doc_id", "rank").alias("leader"),
        F.ceil(F.greatest(size / block_rows, blocks_by_bytes)).alias("blocks"),
    )
    return lookup_join(
        members.drop("bytes"), group_stats.filter(F.col("size") > 1), ["group"], "inner"
    )


def _groups_with_unmatched_members(
    members: DataFrame, components: DataFrame
) -> DataFrame:
    """Return all members of the groups that have unmatched members.

    ``is_stray`` flags the unmatched members, and ``stray_blocks`` is the number of blocks they fill.
    """
    labelled = lookup_join(members, components, ["doc_id"]).withColumn(
        "component", F.coalesce("component", "doc_id")
    )
    component_sizes = labelled.groupBy("group", "component").agg(
        F.count("*").alias("members")
    )
    largest_components = component_sizes.groupBy("group").agg(
        F.max(F.struct("members", "component")).alias("main")
    )
    unmatched_count = F.col("size") - F.col("main.members")
    return (
        lookup_join(labelled, largest_components, ["group"], "inner")
        .filter(unmatched_count > 0)
        .select(
            "group",
            "doc_id",
            "blocks",
            F.ceil(F.col("blocks") * unmatched_count / F.col("size")).alias(
                "stray_blocks"
            ),
            (F.col("component") != F.col("main.component")).alias("is_stray"),
        )
    )


def _replicate_to_tiles(
    members: DataFrame, tile_rows: Column, tile_columns: Column
) -> DataFrame:
    """Replicate each member to every tile of its group in ``tile_rows`` x ``tile_columns``."""
    replicated = members.withColumn("row", F.explode(tile_rows)).withColumn(
        "column", F.explode(tile_columns)
    )
    return replicated.select("group", "row", "column", "doc_id")


def _build_edges(
    tiled_members: DataFrame, payloads: DataFrame, measure: SimilarityMeasure
) -> DataFrame:
    tiles = (
        lookup_join(tiled_members, payloads, ["doc_id"], "inner")
        .groupBy("group", "row", "column")
        .agg(
            F.sort_array(F.collect_list(F.struct("doc_id", "payload"))).alias(
                "members"
            ),
            F.sum(F.octet_length("payload")).alias("bytes"),
        )
    )
    edges = tiles.mapInArrow(
        partial(_link_tiles, measure=measure), "src bigint, dst bigint"
    )
    return checkpoint_to_storage(edges.distinct(), "edges")


def _find_components(edges: DataFrame) -> DataFrame:
    """Compute connected components, coalescing first because full partitions need fewer passes."""
    num_partitions = max(math.ceil(edges.count() / _EDGES_PER_TASK), 1)
    return connected_components(edges.coalesce(num_partitions), _EDGES_PER_TASK).toDF(
        "doc_id", "component"
    )


def _link_tiles(
    batches: Iterator[pa.RecordBatch], measure: SimilarityMeasure
) -> Iterator[pa.RecordBatch]:
    """Yield an edge from each member to the root (first member) of its component within the tile."""
    for batch in rebatch(batches, "bytes"):
        members = batch["members"].flatten()
        is_similar = measure(members.field("payload"))
        roots = np.arange(len(members))
        tile_offsets = lengths_to_offsets(
            batch["members"].value_lengths().to_numpy()
        ).tolist()
        for start, stop in zip(tile_offsets, tile_offsets[1:]):
            _search(np.arange(start, stop), is_similar, roots)
        ids = members.field("doc_id").to_numpy()
        is_linked = ids != ids[roots]
        yield pa.record_batch({"src": ids[is_linked], "dst": ids[roots[is_linked]]})


def _search(unvisited: np.ndarray, is_similar: Callable, roots: np.ndarray) -> None:
    while len(unvisited) > 1:
        root, unvisited = unvisited[0], unvisited[1:]
        frontier = [root]
        while frontier and len(unvisited):
            is_linked = is_similar(frontier.pop(), unvisited)
            neighbours = unvisited[is_linked]
            unvisited = unvisited[~is_linked]
            roots[neighbours] = root
            frontier.extend(neighbours)
