"""Near-duplicate vector detection using a forest of random-projection spill trees.

All trees are built together, one level per pass over the data. Each level projects the vectors onto a random
direction and splits each cell in two. Vectors near the split spill into both children, with a margin that widens
with the local density, so a cluster barely wider than the distance threshold is never split. Vectors in the same
leaf are compared exactly. Pairs are never materialised: tiles emit only link counts and local connected components.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmario.llm.tiles import assign_tiles, open_pairs
from firmario.operators.frames import union_all
from firmario.operators.graph.components import (
    connected_components,
    local_connected_components,
)
from firmario.operators.joins import skew_join
from firmario.workspace import materialize, materialize_and_count, materialize_result

_N_QUANTILES = 33
# Split a cell only if its two children together retain less than this fraction of its pairs.
_MAX_RETAINED_PAIR_FRACTION = 0.9
_LEVELS_PER_PROJECTION = 4
_TILE_LINKS_SCHEMA = "node BIGINT, n_links BIGINT, root BIGINT"


@dataclass(frozen=True)
class SpillForestConfig:
    """Spill forest settings. Two vectors are linked if their cosine similarity is at least ``min_cosine``.

    ``spill`` is the minimum margin on each side of a split, as a fraction of the distance threshold. With the defaults
    and vectors spread over the whole sphere, each level separates about 3% of pairs at the threshold, so even after
    25 levels 99% of them share a leaf in some tree. In denser regions, the margin widens to maintain that recall.
    """

    min_cosine: float = 0.98
    n_trees: int = 8
    leaf_size: int = 1024
    spill: float = 0.25
    seed: int = 0

    @property
    def distance(self) -> float:
        """Distance between unit vectors at ``min_cosine``, and the standard deviation of their projected difference."""
        return math.sqrt(2 - 2 * self.min_cosine)


def _normalize_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert vectors of the same dimension to a float64 matrix with L2-normalised rows."""
    matrix = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _project(
    forest: SpillForestConfig, level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield random projections per vector and tree for ``_LEVELS_PER_PROJECTION`` levels, starting at ``level``."""
    for batch in batches:
        dims = batch["vector"].value_lengths()
        for dim in dims.unique().to_pylist():
            subset = batch.filter(pc.equal(dims, dim))
            shape = dim, forest.n_trees * _LEVELS_PER_PROJECTION
            values = _normalize_vectors(subset["vector"]) @ np.random.default_rng(
                [forest.seed, level]
            ).standard_normal(shape)
            rows, trees = np.divmod(
                np.arange(len(subset) * forest.n_trees), forest.n_trees
            )
            offsets = np.arange(0, values.size + 1, _LEVELS_PER_PROJECTION)
            projections = pa.ListArray.from_arrays(
                offsets, values.astype(np.float32).ravel()
            )
            id_columns = {name: subset[name].take(rows) for name in ("node", "family")}
            yield pa.record_batch(
                {**id_columns, "tree": trees, "projections": projections}
            )


def _spill_margin(
    quantiles: Column, split: Column, forest: SpillForestConfig
) -> Column:
    """Return the margin on each side of a split that keeps the miss rate within that of vectors spread over the sphere.

    The fraction of linked pairs separated is proportional to the density at the split. Each extra
    ``distance / sqrt(2 pi)`` of margin divides it by at least e, as projected differences are normally distributed.
    """
    near_fraction = (
        F.size(
            F.filter(quantiles, lambda value: F.abs(value - split) <= forest.distance)
        )
        / _N_QUANTILES
    )
    density_ratio = F.try_divide(
        near_fraction, F.lit(math.erf(forest.distance / math.sqrt(2)))
    )
    return forest.distance * (
        forest.spill
        + F.log(F.greatest(density_ratio, F.lit(1.0))) / math.sqrt(2 * math.pi)
    )


def _best_split(quantiles: Column, forest: SpillForestConfig) -> Column:
    """Return the ``cut`` and ``margin`` that retain the fewest pairs, or null if the cell is too dense to split."""

    def evaluate_split(split: Column, margin: Column) -> Column:
        left_fraction = (
            F.size(F.filter(quantiles, lambda value: value <= split + margin))
            / _N_QUANTILES
        )
        right_fraction = (
            F.size(F.filter(quantiles, lambda value: value >= split - margin))
            / _N_QUANTILES
        )
        retained_fraction = F.pow(left_fraction, 2) + F.pow(right_fraction, 2)
        return F.struct(
            retained_fraction.alias("pairs_kept"),
            split.alias("cut"),
            margin.alias("margin"),
        )

    candidates = F.zip_with(
        quantiles,
        F.transform(quantiles, lambda split: _spill_margin(quantiles, split, forest)),
        evaluate_split,
    )
    return F.array_min(
        F.filter(
            candidates,
            lambda candidate: candidate["pairs_kept"] < _MAX_RETAINED_PAIR_FRACTION,
        )
    )


def _build_forest(vectors: DataFrame, forest: SpillForestConfig) -> DataFrame:
    """Build the trees and return one row ``(node, tree, group, n)`` per vector and leaf; ``n`` is the leaf size."""
    schema = "node BIGINT, family BIGINT, tree BIGINT, projections ARRAY<FLOAT>"
    probabilities = [(i + 0.5) / _N_QUANTILES for i in range(_N_QUANTILES)]
    leaves, active = [], None
    for level in itertools.count():
        if level % _LEVELS_PER_PROJECTION == 0:
            projected = vectors.select("node", "family", "vector").mapInArrow(
                partial(_project, forest, level), schema
            )
            root_cells = projected.withColumn("group", F.xxhash64("family", "tree"))
            active = (
                projected.join(active.drop("projections"), ["node", "tree"])
                if level
                else root_cells
            )
        active = materialize(active.drop("family"))
        projection = F.col("projections")[level % _LEVELS_PER_PROJECTION]
        split = F.col("cut")
        margin = F.col("margin")
        quantiles = F.percentile_approx(
            projection, probabilities, 10 * _N_QUANTILES
        ).alias("quantiles")
        cells = active.groupBy("group").agg(F.count("*").alias("n"), quantiles)
        best_split = F.when(
            F.col("n") > forest.leaf_size, _best_split(F.col("quantiles"), forest)
        )
        cells = cells.withColumn("chosen", best_split).select(
            "group", "n", "chosen.cut", "chosen.margin"
        )
        cells, n_splits = materialize_and_count(cells, split.isNotNull())
        with_splits = skew_join(active, cells, ["group"])
        leaves.append(
            with_splits.filter(split.isNull()).select("node", "tree", "group", "n")
        )
        if not n_splits:
            return materialize(union_all(leaves))
        sides = F.sequence(
            (projection > split + margin).cast("int"),
            (projection >= split - margin).cast("int"),
        )
        children = with_splits.filter(split.isNotNull()).withColumn(
            "side", F.explode(sides)
        )
        active = children.select(
            "node", "tree", "projections", F.xxhash64("group", "side").alias("group")
        )


def _cosine_similarity(vector_a: Column, vector_b: Column) -> Column:
    def dot(left: Column, right: Column) -> Column:
        return F.aggregate(
            F.zip_with(left, right, lambda a, b: a.cast("double") * b),
            F.lit(0.0),
            lambda acc, x: acc + x,
        )

    return F.nanvl(
        F.try_divide(
            dot(vector_a, vector_b),
            F.sqrt(dot(vector_a, vector_a) * dot(vector_b, vector_b)),
        ),
        F.lit(0.0),
    )


def _find_cliques(
    vectors: DataFrame, leaves: DataFrame, forest: SpillForestConfig
) -> DataFrame:
    """Return ``(node, part, n_in_part)`` for vectors within half the threshold angle of an oversized leaf's centre.

    These vectors form a clique, so links in a large duplicate cluster are counted without pairwise comparisons.
    """
    oversized = leaves.filter(
        (F.col("tree") == 0) & (F.col("n") > forest.leaf_size)
    ).join(vectors, "node")
    by_dimension = oversized.select("group", F.posexplode("vector")).groupBy(
        "group", "pos"
    )
    medians = by_dimension.agg(
        F.percentile_approx("col", 0.5, 100).alias("median")
    ).groupBy("group")
    centre = F.sort_array(F.collect_list(F.struct("pos", "median")))["median"]
    centres = materialize(medians.agg(centre.alias("centre")))
    half_angle_cosine = math.cos(math.acos(forest.min_cosine) / 2) + 1e-9
    near_centre = skew_join(oversized, centres, ["group"]).filter(
        _cosine_similarity(F.col("vector"), F.col("centre")) >= half_angle_cosine
    )
    members = materialize(
        near_centre.groupBy("node").agg(F.min("group").alias("group"))
    )
    sizes = materialize(
        members.groupBy("group").agg(
            F.min("node").alias("part"), F.count("*").alias("n_in_part")
        )
    )
    return skew_join(members, sizes, ["group"]).drop("group")


def _compare_tile_vectors(min_cosine: float, tile: pa.Table) -> pa.Table:
    """Return each linked vector's link count and local component root, using only the links this tile owns."""
    left, right, pair_mask = open_pairs(
        tile["side"].to_numpy(), tile["part"].to_numpy()
    )
    unit_vectors = _normalize_vectors(tile["vector"])
    rows, columns = np.nonzero(
        pair_mask & (unit_vectors[left] @ unit_vectors[right].T >= min_cosine)
    )
    linked_rows, edges = np.unique(
        np.stack([left[rows], right[columns]]), return_inverse=True
    )

    # Two vectors may share several leaves, so count their link only in the leaf with the smallest id.
    leaves = tile["leaves"].take(linked_rows).combine_chunks()
    vector_indices = pc.list_parent_indices(leaves).to_numpy()
    leaf_ids = leaves.flatten().to_numpy()
    is_earlier = leaf_ids < tile["group"][0].as_py()
    earlier_leaves, leaf_indices = np.unique(leaf_ids[is_earlier], return_inverse=True)
    membership = np.zeros((len(linked_rows), len(earlier_leaves)), np.float32)
    membership[vector_indices[is_earlier], leaf_indices] = 1
    owned_edges = edges[:, (membership @ membership.T)[edges[0], edges[1]] == 0]

    nodes = tile["node"].to_numpy()[linked_rows]
    n_links = np.bincount(owned_edges.ravel(), minlength=len(linked_rows))
    roots = nodes[local_connected_components(len(linked_rows), *owned_edges)]
    return pa.table({"node": nodes, "n_links": n_links, "root": roots}).filter(
        n_links > 0
    )


def _compute_dedup_decisions(
    embeddings: DataFrame, forest: SpillForestConfig
) -> DataFrame:
    vector = F.col("embedding")
    is_finite = F.forall(
        vector, lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    is_valid = (
        F.col("label").isNotNull()
        & is_finite
        & F.exists(vector, lambda value: value != 0)
    )
    blocking_key = F.when(is_valid, F.xxhash64("label", F.size(vector))).alias("family")
    node = F.monotonically_increasing_id().alias("node")
    rows = materialize(
        embeddings.select(
            F.col("vec_id").cast("long"), node, blocking_key, vector.alias("vector")
        )
    )
    vectors = rows.dropna(subset="family").drop("vec_id")

    leaves = _build_forest(vectors, forest)
    first_oversized = F.min(
        F.when(F.col("n") > forest.leaf_size, F.col("group"))
    ).alias("oversized")
    indexed = vectors.join(
        leaves.groupBy("node").agg(
            F.collect_list("group").alias("leaves"), first_oversized
        ),
        "node",
    )
    indexed = indexed.join(_find_cliques(vectors, leaves, forest), "node", "left")
    indexed = materialize(indexed.withColumn("part", F.coalesce("part", "node")))
    # A dense cluster is unsplit in every tree. Compare it in its first leaf and treat it as one part in later leaves.
    already_compared = F.col("n_in_part").isNull() & (
        F.col("oversized") < F.col("group")
    )
    part = (
        F.when(already_compared, F.col("oversized"))
        .otherwise(F.col("part"))
        .alias("part")
    )
    members = indexed.withColumn("group", F.explode("leaves")).select(
        "group", "node", part
    )
    members = assign_tiles(members, F.lit(1), forest.leaf_size)
    tiles = members.join(indexed.select("node", "vector", "leaves"), "node").groupBy(
        "tile"
    )
    links = tiles.applyInArrow(
        lambda tile: _compare_tile_vectors(forest.min_cosine, tile), _TILE_LINKS_SCHEMA
    )
    links = materialize(
        links.union(
            indexed.dropna(subset="n_in_part").select(
                "node", F.col("n_in_part") - 1, "part"
            )
        )
    )

    components = connected_components(
        links.select(F.col("node").alias("src"), F.col("root").alias("dst"))
    )
    linked_nodes = (
        links.groupBy("node")
        .agg(F.sum("n_links").alias("n_links"))
        .join(components, "node")
    )
    labelled = (
        rows.select("vec_id", "node")
        .join(linked_nodes, "node", "left")
        .fillna(0, "n_links")
    )
    labelled = materialize(
        labelled.withColumn("component", F.coalesce("component", "node"))
    )
    component_ids = materialize(
        labelled.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    )
    is_kept = F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept")
    return skew_join(labelled, component_ids, ["component"]).select(
        "vec_id", "n_links", "component_id", is_kept
    )


def find_near_duplicate_vectors(
    embeddings: DataFrame, forest: SpillForestConfig = SpillForestConfig()
) -> DataFrame:
    """Return ``vec_id, n_links, component_id, kept`` for each input row ``(vec_id, embedding, label)``.

    Only vectors with the same label and dimension are compared, using double-precision cosine similarity. The
    smallest id in each connected component is kept, with null ids ranked last. Rows with a null label, or a vector
    that is null, empty, all zeros or has a null or non-finite element, are never linked. Duplicate rows are linked
    to each other and get the same decision.
    """
    return materialize_result(
        embeddings.sparkSession, lambda: _compute_dedup_decisions(embeddings, forest)
    )
