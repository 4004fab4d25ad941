"""PageRank for sparse, mostly acyclic graphs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmario.operators.frames import union_all
from firmario.operators.joins import SkewedTable, skew_join
from firmario.workspace import materialize, materialize_if_large

_STEPS_PER_WRITE = 4


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return ``(node, score)`` after a fixed number of iterations over distinct edges; scores sum to the node count.

    Every node starts at 1 and distributes its score evenly over its outgoing edges, or over all nodes if it has
    none. The iteration is linear, so the result is a weighted sum of layers, where layer ``k`` is the mass
    received after ``k`` steps when every node sends 1. Layers shrink quickly because they only retain nodes at
    the end of a long path, so most iterations process a small part of the graph.
    """
    edges = materialize_if_large(edges)
    transition_probs = edges.groupBy("src").agg((1 / F.count("*")).alias("share"))
    weighted_edges = materialize(
        skew_join(edges, transition_probs, ["src"]).withColumnRenamed("src", "node")
    )
    outgoing = SkewedTable(weighted_edges, ["node"])

    layer = weighted_edges.selectExpr(
        "explode(array(node, dst)) AS node", "1D AS mass"
    ).distinct()
    materialized = []
    pending = [layer.withColumn("step", F.lit(0))]
    for step in range(1, iterations + 1):
        contributions = outgoing.join(layer).selectExpr(
            "dst AS node", "mass * share AS mass"
        )
        layer = contributions.groupBy("node").agg(F.sum("mass").alias("mass"))
        pending.append(layer.withColumn("step", F.lit(step)))
        if step % _STEPS_PER_WRITE == 0:
            materialized.append(materialize(union_all(pending)))
            layer = materialized[-1].filter(F.col("step") == step).drop("step")
            pending = []

    layers = union_all(materialized + pending)
    layer_totals = dict(layers.groupBy("step").agg(F.sum("mass")).take(iterations + 1))
    weights = _layer_weights(
        [layer_totals.get(step, 0.0) for step in range(iterations + 1)], damping
    )
    weighted_mass = F.col("mass") * F.lit(weights)[F.col("step")]
    return layers.groupBy("node").agg(F.sum(weighted_mass).alias("score"))


def _layer_weights(layer_totals: Sequence[float], damping: float) -> list[float]:
    """Compute layer weights by power iteration, redistributing the mass of dangling nodes to all nodes."""
    n_nodes = max(layer_totals[0], 1.0)
    weights = [1.0]
    for _ in layer_totals[1:]:
        dangling_mass = sum(
            weight * (layer_totals[k] - layer_totals[k + 1])
            for k, weight in enumerate(weights)
        )
        weights = [
            1 - damping + damping * dangling_mass / n_nodes,
            *(damping * weight for weight in weights),
        ]
    return weights
