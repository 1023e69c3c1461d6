"""Weighted PageRank for a fixed number of iterations.

Each iteration propagates damped scores along the edges and redistributes the remaining mass, from
damping and dangling nodes, uniformly. The result is therefore a weighted sum of random walks of
length 0, 1, 2, ... from the uniform distribution. The walks need no global aggregation, so several
steps run as one Spark job; the weights depend only on each walk's total mass.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delayline.operators.joins import lookup_join
from delayline.sources.scratch import materialize, workspace

_STEPS_PER_JOB = 5


def pagerank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return a ``score`` per ``node``, summing to 1, given edges (``src``, ``dst``, ``weight``)."""
    with workspace(nodes.sparkSession, "scores") as persist_result:
        walks = _propagate_mass(nodes, _transition_weights(edges, damping), iterations)
        masses = dict(walks.groupBy("length").agg(F.sum("mass")).collect())
        weights = _walk_length_weights(
            [masses.get(length, 0.0) for length in range(iterations + 1)]
        )
        score = F.sum(F.col("mass") * F.lit(weights)[F.col("length")])
        return persist_result(walks.groupBy("node").agg(score.alias("score")))


def _transition_weights(edges: DataFrame, damping: float) -> DataFrame:
    """Compute the damped transition probability (``share``) from each ``node`` to each ``dst``."""
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("outgoing"))
    return materialize(
        lookup_join(edges, out_weights, ["src"], "inner").select(
            F.col("src").alias("node"),
            "dst",
            (damping * F.col("weight") / F.col("outgoing")).alias("share"),
        ),
        "link-shares",
    )


def _propagate_mass(
    nodes: DataFrame, transitions: DataFrame, max_length: int
) -> DataFrame:
    """Compute the ``mass`` per ``node`` after ``length`` damped steps, starting at 1 per node."""
    walk = nodes.select("node", F.lit(1.0).alias("mass"))
    materialized, pending = [], []
    for length in range(max_length + 1):
        if length:
            walk = (
                lookup_join(transitions, walk, ["node"], "inner")
                .groupBy(F.col("dst").alias("node"))
                .agg(F.sum(F.col("mass") * F.col("share")).alias("mass"))
            )
        pending.append(walk.withColumn("length", F.lit(length)))
        if length == max_length or (length and length % _STEPS_PER_JOB == 0):
            materialized.append(
                materialize(reduce(DataFrame.unionByName, pending), "walks")
            )
            walk = materialized[-1].filter(F.col("length") == length).drop("length")
            pending = []
    return reduce(DataFrame.unionByName, materialized)


def _walk_length_weights(masses: list[float]) -> list[float]:
    """Return the weight of each walk length in the final scores, given each walk's total mass."""
    node_count = masses[0] or 1.0
    weights = []
    for _ in masses:
        propagated_mass = sum(
            weight * mass for weight, mass in zip(weights, masses[1:])
        )
        weights.insert(0, (1 - propagated_mass) / node_count)
    return weights
