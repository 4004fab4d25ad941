"""Connected components by iterative graph contraction."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmario.operators.joins import skew_join
from firmario.workspace import materialize, materialize_and_count

EDGES_PER_CHUNK = 2_000_000
# Once the edge count falls to this fraction of a chunk, finishing in one task is faster than contracting further.
_LAST_LEVEL_FRACTION = 0.1


def _iter_chunks(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.Table]:
    buffer = None
    for batch in batches:
        batch_table = pa.Table.from_batches([batch])
        buffer = (
            batch_table if buffer is None else pa.concat_tables([buffer, batch_table])
        )
        while buffer.num_rows >= chunk_size:
            yield buffer.slice(0, chunk_size)
            buffer = buffer.slice(chunk_size)
    if buffer is not None and buffer.num_rows:
        yield buffer


def local_connected_components(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node (0 to ``n_nodes - 1``) of an in-memory graph with the smallest node in its component."""
    root = np.arange(n_nodes)
    while not np.array_equal(root[src], root[dst]):
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while not np.array_equal(root[root], root):
            root = root[root]
    return root


def _chunk_roots(edges: pa.Table) -> pa.RecordBatch:
    """Map each node in a chunk of edges to the first node of its local component in global hash order."""
    endpoints = pa.chunked_array(edges["src"].chunks + edges["dst"].chunks)
    nodes = pc.unique(endpoints)
    hashes = pd.util.hash_array(nodes.to_numpy(zero_copy_only=False), categorize=False)
    sort_keys = [("hash", "ascending"), ("node", "ascending")]
    nodes = nodes.take(
        pc.sort_indices(pa.table({"hash": hashes, "node": nodes}), sort_keys)
    )
    src, dst = np.split(pc.index_in(endpoints, nodes).to_numpy(), 2)
    return pa.record_batch(
        {
            "node": nodes,
            "component": nodes.take(local_connected_components(len(nodes), src, dst)),
        }
    )


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Return ``(node, component)``, labelling each endpoint of the undirected edges with its component's root node.

    Tasks contract bounded chunks of edges into their local roots. When a node has several roots, they are linked
    to form a smaller graph for the next level. Roots are chosen in hash order, so a chain of any length takes a
    logarithmic number of levels, and the edges of a high-degree node can be spread over many tasks.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(_chunk_roots, _iter_chunks(batches, edges_per_chunk))

    node_type = edges.schema["src"].dataType.simpleString()
    schema = f"node {node_type}, component {node_type}"
    levels = []
    edges, n_edges = materialize_and_count(edges.select("src", "dst"))
    while n_edges > _LAST_LEVEL_FRACTION * edges_per_chunk:
        edges_by_endpoint = edges.select(
            "src", "dst", F.explode(F.array("src", "dst")).alias("end")
        )
        # Sort so that edges fall into the same chunks when a task is retried.
        partitioned_edges = (
            edges_by_endpoint.hint("rebalance", "end")
            .sortWithinPartitions("end", "src", "dst")
            .drop("end")
        )
        roots = partitioned_edges.mapInArrow(contract_partition, schema)
        # A node has at most one root per chunk, regardless of its degree.
        level = materialize(
            roots.groupBy("node").agg(
                F.sort_array(F.collect_set("component")).alias("roots")
            )
        )
        levels.append(level.select("node", F.col("roots")[0].alias("component")))
        root_edges = level.select(
            F.col("roots")[0].alias("src"), F.explode("roots").alias("dst")
        )
        edges, n_edges = materialize_and_count(
            root_edges.filter(F.col("src") != F.col("dst")).distinct()
        )

    labels = materialize(edges.coalesce(1).mapInArrow(contract_partition, schema))
    for level in reversed(levels):
        merged = skew_join(
            level, labels.toDF("component", "merged"), ["component"], "left"
        )
        labels = materialize(
            merged.select("node", F.coalesce("merged", "component").alias("component"))
        )
    return labels


def relabel_components(labels: DataFrame) -> DataFrame:
    """Relabel each ``component`` with its smallest node and add its ``size``, preserving other columns."""
    component_stats = labels.groupBy("component").agg(
        F.min("node").alias("smallest"), F.count("*").alias("size")
    )
    joined = skew_join(labels, component_stats, ["component"])
    return joined.drop("component").withColumnRenamed("smallest", "component")
