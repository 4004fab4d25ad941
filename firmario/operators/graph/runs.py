"""Path compression for long chains of single-parent nodes, in a logarithmic number of passes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmario.operators.joins import skew_join
from firmario.workspace import materialize_and_count


def compress_chains(edges: DataFrame) -> DataFrame:
    """Return ``(node, anchor, length)`` for each single-parent node.

    The anchor is the nearest ancestor with zero or multiple parents. It is found by pointer jumping, which doubles
    the distance covered each pass. Nodes whose chain traces back to a cycle with no incoming edges have no anchor
    and are omitted.
    """
    parents = edges.groupBy("dst").agg(
        F.count("*").alias("n"), F.min("src").alias("anchor")
    )
    chains = parents.filter("n = 1").selectExpr("dst AS node", "anchor", "1L AS length")
    prev_n_updated = None
    while True:
        next_anchors = chains.selectExpr(
            "node AS anchor", "anchor AS next", "length AS extra"
        )
        updated_chains = skew_join(chains, next_anchors, ["anchor"], "left").selectExpr(
            "node",
            "coalesce(next, anchor) AS anchor",
            "length + coalesce(extra, 0) AS length",
            "next IS NOT NULL AS moved",
        )
        chains, n_updated = materialize_and_count(updated_chains, F.col("moved"))
        # If no additional anchors converged in this pass, the remaining ones are on a cycle.
        if n_updated in (0, prev_n_updated):
            return chains.filter("NOT moved").drop("moved")
        prev_n_updated = n_updated
