"""Strongly connected components using trimming and forward-backward label propagation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmario.operators.frames import union_all
from firmario.operators.graph.runs import compress_chains
from firmario.operators.joins import SkewedTable, skew_join
from firmario.workspace import materialize, materialize_and_count, materialize_if_large

# Stop trimming once a pass retains more than this fraction of the edges; label propagation handles the rest.
_TRIM_RATIO_THRESHOLD = 0.7


def strong_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)``, where two nodes share a component if and only if they are mutually reachable.

    Every node on a cycle is included. Other nodes are either omitted or form singleton components.

    Each node is labelled with its minimum ancestor and minimum descendant. If the two match, that label is its
    component id. An edge between differently labelled nodes cannot be on a cycle, so removing these edges splits
    the remaining graph into smaller subgraphs for the next iteration.
    """
    # Order nodes by hash so labels propagate along a chain in a logarithmic number of passes, regardless of its ids.
    hashed_endpoints = [
        F.struct(F.xxhash64(name).alias("hash"), F.col(name).alias("id")).alias(name)
        for name in ("src", "dst")
    ]
    component_dfs = [
        edges.select(F.col("src").alias("node"), F.col("src").alias("component")).limit(
            0
        )
    ]
    edges, n_edges = _trim_dangling_edges(edges.select(*hashed_endpoints))
    while n_edges:
        labels = _min_reachability_labels(edges)
        is_resolved = F.col("ends.upstream") == F.col("ends.downstream")
        component_dfs.append(
            labels.filter(is_resolved)
            .select("node.id", "ends.upstream.id")
            .toDF("node", "component")
        )
        edges, n_edges = _trim_dangling_edges(
            _filter_same_label_edges(edges, labels.filter(~is_resolved))
        )
        if n_edges:
            edges, n_edges = _trim_dangling_edges(_drop_dangling_chains(edges))
    return union_all(component_dfs)


def _trim_dangling_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Drop edges whose source has no incoming edges or whose destination has no outgoing edges."""
    edges, n_edges = materialize_and_count(edges)
    while n_edges:
        nodes_with_incoming = edges.select(F.col("dst").alias("src")).distinct()
        nodes_with_outgoing = edges.select(F.col("src").alias("dst")).distinct()
        trimmed_edges = materialize_if_large(
            skew_join(edges, nodes_with_incoming, ["src"], "semi")
        )
        prev_n_edges = n_edges
        edges, n_edges = materialize_and_count(
            skew_join(trimmed_edges, nodes_with_outgoing, ["dst"], "semi")
        )
        if n_edges > prev_n_edges * _TRIM_RATIO_THRESHOLD:
            break
    return edges, n_edges


def _drop_dangling_chains(edges: DataFrame) -> DataFrame:
    """Drop entire chains that start at a root node, which trimming would only shorten by one edge per pass."""
    nodes_with_incoming = edges.select(F.col("dst").alias("anchor")).distinct()
    dangling_nodes = skew_join(
        compress_chains(edges), nodes_with_incoming, ["anchor"], "anti"
    )
    return skew_join(edges, dangling_nodes.selectExpr("node AS dst"), ["dst"], "anti")


def _min_reachability_labels(edges: DataFrame) -> DataFrame:
    """Return each node's minimum ancestor and minimum descendant as ``ends``; both include the node itself."""
    columns = ("forward", "node", "next")
    forward_edges = edges.select(F.lit(True), "src", "dst").toDF(*columns)
    bidirectional_edges = forward_edges.unionByName(
        edges.select(F.lit(False), "dst", "src").toDF(*columns)
    )
    outgoing = SkewedTable(bidirectional_edges, ["forward", "node"])
    initial_labels = bidirectional_edges.selectExpr(
        "forward", "stack(2, node, node, next, least(node, next)) AS (node, label)"
    )
    labels = initial_labels.groupBy("forward", "node").agg(
        F.min("label").alias("label")
    )
    labels, converged = materialize(labels), False
    while not converged:
        propagated = outgoing.join(labels).selectExpr(
            "forward", "next AS node", "label AS offer"
        )
        pointer_jumps = skew_join(
            labels, labels.toDF("forward", "label", "offer"), ["forward", "label"]
        )
        candidates = pointer_jumps.unionByName(propagated, allowMissingColumns=True)
        min_labels = candidates.groupBy("forward", "node").agg(
            F.min("offer").alias("offer"), F.min("label").alias("old")
        )
        min_labels = materialize(min_labels)
        labels = min_labels.selectExpr("forward", "node", "offer AS label")
        converged = min_labels.filter("offer != old").isEmpty()
    upstream = F.min(F.when(F.col("forward"), F.col("label"))).alias("upstream")
    downstream = F.min(F.when(~F.col("forward"), F.col("label"))).alias("downstream")
    return labels.groupBy("node").agg(F.struct(upstream, downstream).alias("ends"))


def _filter_same_label_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    labelled_edges = materialize_if_large(
        skew_join(edges, labels.toDF("src", "ends"), ["src"])
    )
    return skew_join(
        labelled_edges, labels.toDF("dst", "ends"), ["dst", "ends"], "semi"
    ).select("src", "dst")
