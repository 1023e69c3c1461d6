"""Connected components by repeated local contraction.

Based on Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale via Local Contractions"
(2018). Each task contracts the nodes connected by its local edges. Nodes shared between tasks link
the contracted nodes, forming a much smaller graph for the next iteration. Random priorities keep
the number of iterations logarithmic, even for long chains.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delayline.operators.joins import lookup_join
from delayline.schemas import build_struct
from delayline.session import register_pickle_by_value
from delayline.sources.scratch import materialize, workspace

register_pickle_by_value(__name__)


def connected_components(edges: DataFrame, chunk_edges: int = 1_000_000) -> DataFrame:
    """Label each ``node`` in the edge list (``src``, ``dst``) with its ``component``.

    A component is identified by one of its nodes. A task holds at most ``chunk_edges`` edges at a
    time, regardless of node degree or component size.
    """
    with workspace(edges.sparkSession, "components") as persist_result:
        return persist_result(_components_by_contraction(edges, chunk_edges))


def _components_by_contraction(edges: DataFrame, chunk_edges: int) -> DataFrame:
    levels = []
    for seed in count():
        roots = materialize(_local_roots(edges, seed, chunk_edges), "local-roots")
        labels = roots.groupBy("node").agg(F.min("root").alias("component"))
        levels.append(labels)
        contracted_edges = (
            lookup_join(roots, labels, ["node"], "inner")
            .filter(F.col("root") != F.col("component"))
            .select("root", "component")
        )
        if contracted_edges.isEmpty():
            break
        edges = _partition_by_node(contracted_edges)

    components = levels.pop()
    for level in reversed(levels):
        parent_labels = components.toDF("component", "coarser")
        components = lookup_join(level, parent_labels, ["component"]).select(
            "node", F.coalesce("coarser", "component").alias("component")
        )
    return components


def _partition_by_node(contracted_edges: DataFrame) -> DataFrame:
    """Emit edges in both directions and partition by source node, splitting skewed partitions."""
    forward = F.struct(F.col("root").alias("src"), F.col("component").alias("dst"))
    backward = F.struct(F.col("component").alias("src"), F.col("root").alias("dst"))
    edges = contracted_edges.distinct().select(F.inline(F.array(forward, backward)))
    return edges.hint("rebalance", "src").sortWithinPartitions("src")


def _local_roots(edges: DataFrame, seed: int, chunk_edges: int) -> DataFrame:
    """Return each node's local component root for every chunk it appears in."""
    node_type = edges.schema["src"].dataType
    priorities = [
        F.xxhash64(F.lit(seed), endpoint).alias(f"{endpoint}_priority")
        for endpoint in ("src", "dst")
    ]
    return edges.select("src", "dst", *priorities).mapInArrow(
        partial(_contract_chunks, chunk_edges=chunk_edges),
        build_struct(node=node_type, root=node_type),
    )


def _contract_chunks(
    batches: Iterator[pa.RecordBatch], chunk_edges: int
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        edges = pa.Table.from_batches([*buffer, batch])
        while len(edges) >= chunk_edges:
            yield _contract(edges.slice(0, chunk_edges))
            edges = edges.slice(chunk_edges)
        buffer = edges.to_batches() if len(edges) else []
    if buffer:
        yield _contract(pa.Table.from_batches(buffer))


def _contract(edges: pa.Table) -> pa.RecordBatch:
    """Map each node to the minimum-priority node in its component using vectorized union-find."""
    endpoints = pa.concat_arrays(
        [*edges["src"].chunks, *edges["dst"].chunks]
    ).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    priority = np.empty(len(endpoints.dictionary), np.int64)
    priority[codes] = np.concatenate([edges["src_priority"], edges["dst_priority"]])
    priority_order = np.argsort(priority)
    nodes = endpoints.dictionary.take(priority_order)
    src, dst = np.argsort(priority_order)[codes].reshape(2, -1)

    parent = np.arange(len(nodes))
    while src.size:
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        roots_differ = parent[src] != parent[dst]
        src = parent[src[roots_differ]]
        dst = parent[dst[roots_differ]]
    return pa.record_batch({"node": nodes, "root": nodes.take(parent)})
