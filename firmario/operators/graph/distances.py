"""Multi-source shortest paths.

Each pass extends every path by one link. This works well for the wide, shallow part of a graph, but a long chain
would need one pass per link. After the first few passes, paths are therefore also extended through their entire
block, a connected subgraph small enough to fit in one task.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from firmario.operators.frames import union_all
from firmario.operators.graph.components import connected_components
from firmario.operators.graph.runs import compress_chains
from firmario.operators.joins import join_children, skew_join
from firmario.workspace import materialize

LINKS_PER_BLOCK = 250_000
_PLAIN_PASSES = 3
# Components too large for a block are split by removing nodes whose degree exceeds each of these thresholds in turn.
_HUB_DEGREES = (64, 16, 8)
_MAX_LAYERS = 6
_ROWS_PER_BATCH = 50_000


def _drop_hub_links(links: DataFrame, max_degree: int) -> DataFrame:
    degrees = (
        links.select(F.explode(F.array("anchor", "node")).alias("end"))
        .groupBy("end")
        .count()
    )
    hubs = materialize(degrees.filter(F.col("count") > max_degree).select("end"))
    for endpoint in ("anchor", "node"):
        links = skew_join(links, hubs.toDF(endpoint), [endpoint], "anti")
    return materialize(links)


def _assign_blocks(links: DataFrame, max_links: int) -> DataFrame:
    """Assign links to a connected ``block`` of at most ``max_links`` links, omitting those that fit in no block."""
    blocks = []
    for max_degree in (None, *_HUB_DEGREES):
        links = _drop_hub_links(links, max_degree) if max_degree else links
        components = connected_components(
            links.selectExpr("anchor AS src", "node AS dst")
        ).toDF("anchor", "block")
        labelled_links = materialize(skew_join(links, components, ["anchor"]))
        oversized_blocks = materialize(
            labelled_links.groupBy("block").count().filter(F.col("count") > max_links)
        )
        blocks.append(skew_join(labelled_links, oversized_blocks, ["block"], "anti"))
        if oversized_blocks.isEmpty():
            break
        links = skew_join(labelled_links, oversized_blocks, ["block"], "semi").drop(
            "block"
        )
    return materialize(union_all(blocks))


def _run_block_dijkstra(
    batches: Iterator[pa.RecordBatch], per_root: bool
) -> Iterator[dict]:
    """Run Dijkstra's algorithm on one block. Rows with a root are the starting paths; the rest are its links."""
    successors = defaultdict(list)
    queues = defaultdict(list)
    for batch in batches:
        for row in batch.to_pylist():
            if row["root"] is None:
                successors[row["anchor"]].append((row["length"], row["node"]))
            else:
                queues[row["root"] if per_root else None].append(
                    (row["depth"], row["root"], row["node"])
                )
    for queue in queues.values():
        heapq.heapify(queue)
        visited = set()
        while queue:
            depth, root, node = heapq.heappop(queue)
            if node not in visited:
                visited.add(node)
                yield {"node": node, "root": root, "depth": depth}
                for length, successor in successors[node]:
                    heapq.heappush(queue, (depth + length, root, successor))


def _extend_paths_in_blocks(
    paths: DataFrame, blocks: DataFrame, per_root: bool, max_links: int
) -> DataFrame:
    """Extend paths to all reachable nodes in their blocks. Blocks with many entry paths are replicated across tasks."""
    schema = to_arrow_schema(paths.schema)

    def search_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = _run_block_dijkstra(batches, per_root)
        while rows := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(rows, schema)

    entry_paths = materialize(
        skew_join(
            paths, blocks.selectExpr("anchor AS node", "block").distinct(), ["node"]
        )
    )
    replica_counts = materialize(
        entry_paths.groupBy("block").agg(
            F.ceil(F.count("*") / max_links).alias("n_copies")
        )
    )
    entry_paths = skew_join(entry_paths, replica_counts, ["block"]).withColumn(
        "copy", F.pmod(F.xxhash64("root"), "n_copies")
    )
    links = skew_join(blocks, replica_counts, ["block"]).withColumn(
        "copy", F.expr("explode(sequence(0, n_copies - 1))")
    )
    search_input = links.unionByName(entry_paths, allowMissingColumns=True)
    return search_input.groupBy("block", "copy").applyInArrow(
        search_block, paths.schema
    )


def _extend(paths: DataFrame, links: DataFrame) -> DataFrame:
    extended = join_children(
        paths.withColumnRenamed("node", "anchor"), links, ["anchor"]
    )
    return extended.selectExpr("node", "root", "depth + length AS depth")


def _keep_shortest_per_key(paths: DataFrame, key: Sequence[str]) -> DataFrame:
    shortest = paths.groupBy(*key).agg(F.min(F.struct("depth", "root")).alias("best"))
    return shortest.select("node", "best.root", "best.depth")


def _shortest_paths(
    links: DataFrame, initial_paths: DataFrame, per_root: bool, max_links: int
) -> DataFrame:
    """Return shortest paths ``(node, root, depth)`` over ``(anchor, node, length)`` links.

    With ``per_root``, keep a path from each root. Otherwise keep the nearest root, breaking ties by smallest id.
    """
    key = ["node", "root"] if per_root else ["node"]
    frontier = materialize(initial_paths)
    layers, blocks, n_passes = [frontier], None, 0

    def filter_improved_paths(paths: DataFrame) -> DataFrame:
        known_paths = union_all(layers).toDF("known_node", "known_root", "known_depth")
        same_key = [F.col(name) == F.col(f"known_{name}") for name in key]
        not_improved = F.struct("depth", "root") >= F.struct(
            "known_depth", "known_root"
        )
        return materialize(
            _keep_shortest_per_key(paths, key).join(
                known_paths, [*same_key, not_improved], "anti"
            )
        )

    while not (frontier := filter_improved_paths(_extend(frontier, links))).isEmpty():
        n_passes += 1
        if n_passes > _PLAIN_PASSES:
            blocks = _assign_blocks(links, max_links) if blocks is None else blocks
            frontier = filter_improved_paths(
                frontier.union(
                    _extend_paths_in_blocks(frontier, blocks, per_root, max_links)
                )
            )
        layers.append(frontier)
        if len(layers) > _MAX_LAYERS:
            layers[:] = [materialize(union_all(layers))]
    return _keep_shortest_per_key(union_all(layers), key)


def nearest_sources(
    memberships: DataFrame, sources: DataFrame, links_per_block: int = LINKS_PER_BLOCK
) -> DataFrame:
    """Find each node's nearest source, where nodes that share a group are one hop apart.

    Takes distinct ``(node, group)`` memberships and distinct ``(node)`` sources. Returns ``(node, distance,
    source)`` for every reachable node, breaking ties by smallest source. The search runs on the bipartite
    node-group graph, which avoids generating all pairs of a group's members.
    """
    endpoints = memberships.selectExpr(
        "'n' || node AS member", "'g' || `group` AS club"
    )
    links = endpoints.selectExpr(
        "stack(2, member, club, 1L, club, member, 1L) AS (anchor, node, length)"
    )
    initial_paths = sources.selectExpr(
        "'n' || node AS node", "node AS root", "0L AS depth"
    )
    paths = _shortest_paths(
        materialize(links), initial_paths, False, links_per_block
    ).filter(F.col("node").startswith("n"))
    node = (
        F.substr("node", F.lit(2)).cast(sources.schema["node"].dataType).alias("node")
    )
    return paths.select(
        node,
        (F.col("depth") / 2).cast("int").alias("distance"),
        F.col("root").alias("source"),
    )


def root_distances(
    edges: DataFrame, links_per_block: int = LINKS_PER_BLOCK
) -> DataFrame:
    """Return the shortest distance from each root to every node it reaches, as ``(node, root, depth)``.

    Edges must be distinct with no self-loops. A root has outgoing edges but no incoming edges. Chains of
    single-parent nodes are first compressed into their upstream junction, so the search only visits junctions.
    """
    edges = materialize(edges)
    chains = compress_chains(edges)
    in_degrees = edges.groupBy("dst").count()
    junction_edges = skew_join(edges, in_degrees.filter("count > 1"), ["dst"], "semi")
    links = skew_join(
        junction_edges, chains.withColumnRenamed("node", "src"), ["src"], "left"
    ).selectExpr(
        "coalesce(anchor, src) AS anchor",
        "dst AS node",
        "coalesce(length, 0) + 1 AS length",
    )
    links = materialize(
        links.groupBy("anchor", "node").agg(F.min("length").alias("length"))
    )
    roots = (
        edges.select("src")
        .distinct()
        .join(in_degrees.selectExpr("dst AS src"), "src", "anti")
    )
    initial_paths = roots.selectExpr("src AS node", "src AS root", "0L AS depth")
    junction_paths = _shortest_paths(links, initial_paths, True, links_per_block)
    return junction_paths.filter("depth > 0").unionByName(
        _extend(junction_paths, chains)
    )
