"""Find near-duplicate documents with an inverted index join on MinHash signature coordinates.

Each distinct shingle set is indexed under every (coordinate, value) of its signature, and its posting lists are
sorted from shortest to longest. Two sets with enough collisions must share a list in a prefix of that order, so
only those lists are joined (prefix filtering). The long lists are checked only for candidate pairs (after Li, Lu
and Lu, 2008). Every edge is verified against the full shingle sets.

Each set is first compared with the most central set in its prefix lists, which connects most of a large cluster in
linear time. After that, only sets that share a list and are not yet connected need to be compared.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmario.llm.arrays import (
    list_spans,
    mix64,
    permutation_multipliers,
    iter_with_memory_release,
    shingle_hashes,
    split_words,
    iter_text_blocks,
)
from firmario.llm.corpus import (
    filter_by_keys,
    prepare_for_python,
    filter_kept_documents,
    row_key,
    select_texts,
)
from firmario.llm.shards import estimate_shard_count, records, find_repeated_entries
from firmario.llm.tiles import assign_tiles, open_pairs
from firmario.operators.graph.components import connected_components
from firmario.operators.joins import skew_join
from firmario.workspace import materialize, materialize_and_count, materialize_result

# The lowest byte of a posting's hash stores its coordinate.
_COORDINATES = 256
_POSTING = np.dtype([("hash", "u8"), ("node", "i8")])
_SHINGLES_PER_BATCH = _SETS_AT_A_TIME = 1024
_LISTS_AT_A_TIME, _PAIRS_AT_A_TIME = 16, 20_000
# Fixed cost added to a document's shingle count when sizing tiles.
_DOCUMENT_OVERHEAD = 2_000
# A posting list that covers at least this fraction of a large component is assigned to that component.
_CLUSTER_FRACTION = 1 / 16


@dataclass(frozen=True)
class MinHashConfig:
    """Match documents whose ``shingle_words``-word shingles have a Jaccard similarity of at least ``percent``.

    ``miss_chance`` bounds the false negative rate at exactly that similarity; the rate is lower for more similar pairs.
    ``block_load`` is the approximate number of shingles on each side of a tile and does not affect results.
    """

    percent: int = 80
    shingle_words: int = 5
    n_hashes: int = 128
    miss_chance: float = 1e-6
    block_load: int = 500_000

    def __post_init__(self) -> None:
        if not 0 < self.n_hashes <= _COORDINATES:
            raise ValueError(f"A signature has 1 to {_COORDINATES} coordinates")

    @property
    def min_collisions(self) -> int:
        """The highest collision threshold that keeps the false negative rate within ``miss_chance``."""
        n, p = self.n_hashes, self.percent / 100
        binomial_cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return max(
            1, sum(probability <= self.miss_chance for probability in binomial_cdf)
        )


def _shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield each text's sorted distinct shingle hashes. A text shorter than ``width`` words is a single shingle."""
    for block in iter_text_blocks([pa.record_batch({"text": texts})]):
        words = split_words(block["text"])
        shingles = shingle_hashes(words.hashes, width)
        for start, stop in pairwise(words.bounds.tolist()):
            if stop - start < width:
                yield shingle_hashes(words.hashes[start:stop], max(1, stop - start))
            else:
                doc_shingles = np.sort(shingles[start : stop - width + 1])
                yield doc_shingles[
                    np.concatenate([[True], doc_shingles[1:] != doc_shingles[:-1]])
                ]


def _compute_signatures(
    rule: MinHashConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    multipliers = permutation_multipliers(rule.n_hashes)[:, None]
    for batch in batches:
        sizes, digests, signatures = [], [], []
        for shingles in _shingle_sets(batch["text"], rule.shingle_words):
            minhash = np.full(rule.n_hashes, np.iinfo(np.uint64).max)
            for start in range(0, len(shingles), _SHINGLES_PER_BATCH):
                minhash = np.minimum(
                    minhash,
                    (multipliers * shingles[start : start + _SHINGLES_PER_BATCH]).min(
                        axis=1
                    ),
                )
            sizes.append(len(shingles))
            digests.append(hashlib.sha256(shingles).digest()[:16])
            signatures.append(minhash.tobytes())
        id_columns = {"doc_id": batch["doc_id"], "key": batch["key"]}
        yield pa.record_batch(
            {
                **id_columns,
                "n_shingles": sizes,
                "digest": digests,
                "signature": signatures,
            }
        )


def _emit_postings(
    n_hashes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    for batch in batches:
        for chunk in pa.table(batch).to_batches(_SETS_AT_A_TIME):
            signatures = np.frombuffer(
                b"".join(chunk["signature"].to_pylist()), np.uint64
            ).reshape(-1, n_hashes)
            hashes = mix64(signatures) * _COORDINATES + np.arange(
                n_hashes, dtype=np.uint64
            )
            yield records(
                _POSTING,
                hash=hashes.ravel(),
                node=np.repeat(chunk["node"].to_numpy(), n_hashes),
            )


def _find_candidates(
    signatures: DataFrame, n_sets: int, rule: MinHashConfig
) -> DataFrame:
    """Return the sets that share enough posting lists, with their ``lists`` (shortest first) and ``centrality``."""
    n_shards = estimate_shard_count(n_sets * rule.n_hashes)
    postings = find_repeated_entries(
        signatures.select("node", "signature"),
        partial(_emit_postings, rule.n_hashes),
        _POSTING,
        n_shards,
    )
    posting_lists = F.sort_array(F.collect_list(F.struct("n", "hash")))["hash"].alias(
        "lists"
    )
    lists_by_node = (
        postings.repartition("node")
        .groupBy("node")
        .agg(posting_lists, F.sum("n").alias("centrality"))
    )
    candidates = lists_by_node.filter(F.size("lists") >= rule.min_collisions)
    return materialize(
        candidates.join(signatures.select("node", "key", "n_shingles"), "node")
    )


def _explode_prefix_lists(candidates: DataFrame, rule: MinHashConfig) -> DataFrame:
    """Return one row per set and prefix list. ``group`` identifies the list and ``rank`` is its index in the prefix."""
    prefix = F.slice("lists", 1, F.size("lists") - rule.min_collisions + 1)
    return candidates.select("*", F.posexplode(prefix).alias("rank", "group"))


def _document_cost() -> Column:
    return F.col("n_shingles") + _DOCUMENT_OVERHEAD


def _star_tiles(candidates: DataFrame, rule: MinHashConfig) -> DataFrame:
    """Build tiles that pair each set only with its hub, the most central set in its prefix lists."""
    postings = _explode_prefix_lists(candidates, rule).select(
        "group", "node", "centrality", "n_shingles"
    )
    leaders = materialize(
        postings.groupBy("group").agg(
            F.max(F.struct("centrality", "node")).alias("leader")
        )
    )
    leaders_by_node = skew_join(postings, leaders, ["group"]).groupBy(
        "node", "n_shingles"
    )
    spokes = materialize(
        leaders_by_node.agg(F.max("leader")["node"].alias("hub")).filter(
            F.col("hub") != F.col("node")
        )
    )
    hubs = materialize(
        spokes.groupBy("hub").agg(
            F.ceil(F.sum(_document_cost()) / rule.block_load).alias("n_blocks")
        )
    )
    spoke_block = F.pmod(F.xxhash64("node"), "n_blocks").alias("block")
    hub_block = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)).alias("block")
    members = skew_join(spokes, hubs, ["hub"]).select(
        "hub", spoke_block, "node", F.lit(1).alias("side")
    )
    members = members.union(hubs.select("hub", hub_block, "hub", F.lit(-1)))
    tile_columns = {
        "tile": F.xxhash64("hub", "block"),
        "part": F.col("node"),
        "rank": F.lit(-1),
    }
    return skew_join(members, candidates, ["node"]).withColumns(tile_columns)


def _posting_list_tiles(candidates: DataFrame, rule: MinHashConfig) -> DataFrame:
    """Build tiles that pair any two sets from different components that share a prefix list.

    Similar sets share many lists. Lists with identical members are deduplicated to the first, since all their pairs
    collide there first. Lists that cover much of the same large component are tiled together as a single group.
    """
    postings = _explode_prefix_lists(candidates, rule).select(
        "group", "node", "part", "rank", "n_shingles"
    )
    component_costs = candidates.groupBy("part").agg(
        F.sum(_document_cost()).alias("total")
    )
    large_components = materialize(
        component_costs.filter(F.col("total") > rule.block_load)
    )
    aggs = F.bit_xor("members").alias("members"), F.min("rank").alias("rank")
    overlaps = postings.withColumn("members", F.xxhash64("node")).groupBy(
        "group", "part"
    )
    overlaps = skew_join(
        overlaps.agg(*aggs, F.sum(_document_cost()).alias("load")),
        large_components,
        ["part"],
        "left",
    )
    cluster = F.max_by(
        "part",
        F.when(F.col("load") >= _CLUSTER_FRACTION * F.col("total"), F.col("load")),
    ).alias("family")
    lists = (
        overlaps.groupBy("group")
        .agg(*aggs, cluster, F.count("*").alias("n_parts"))
        .filter(F.col("n_parts") > 1)
    )
    unique_lists = lists.groupBy("members").agg(
        F.min_by("group", "rank").alias("group"), F.min("family").alias("family")
    )
    overrides = {
        "group": F.coalesce("family", "group"),
        "rank": F.nvl2("family", F.lit(-1), "rank"),
    }
    members = (
        skew_join(postings, materialize(unique_lists), ["group"])
        .withColumns(overrides)
        .select(*postings.columns)
    )
    tiles = assign_tiles(
        materialize(members.distinct()), _document_cost(), rule.block_load
    )
    return tiles.join(candidates.select("node", "lists"), "node")


def _tile_pairs(
    lists: np.ndarray,
    rank: np.ndarray,
    side: np.ndarray,
    part: np.ndarray,
    min_collisions: int,
) -> np.ndarray:
    """Return the left and right indices of a tile's pairs that share enough posting ``lists`` (zero-padded).

    The left set's lists are scanned in order, and a pair is pruned once it can no longer reach the threshold. It is
    also pruned if it collides before ``rank``, because the tile for that earlier list already covers it.
    """
    coordinates = lists % _COORDINATES
    by_coordinate = np.full((len(lists), _COORDINATES), -1)
    members, positions = np.nonzero(lists)
    by_coordinate[members, coordinates[members, positions]] = lists[members, positions]

    def filter_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        mismatch_budget = np.full(len(left), lists.shape[1] - min_collisions)
        for start in range(0, lists.shape[1], _LISTS_AT_A_TIME):
            span = slice(start, start + _LISTS_AT_A_TIME)
            collides = (
                by_coordinate[right[:, None], coordinates[left, span]]
                == lists[left, span]
            )
            collided_earlier = (
                collides & (np.arange(lists.shape[1])[span] < rank[left, None])
            ).any(axis=1)
            mismatch_budget -= (~collides).sum(axis=1)
            is_candidate = (mismatch_budget >= 0) & ~collided_earlier
            left = left[is_candidate]
            right = right[is_candidate]
            mismatch_budget = mismatch_budget[is_candidate]
            if not len(left):
                break
        return np.stack([left, right])

    left_idx, right_idx, pair_mask = open_pairs(side, part)
    rows, columns = np.nonzero(pair_mask)
    chunks = [
        slice(offset, offset + _PAIRS_AT_A_TIME)
        for offset in range(0, len(rows) + 1, _PAIRS_AT_A_TIME)
    ]
    return np.concatenate(
        [
            filter_pairs(left_idx[rows[chunk]], right_idx[columns[chunk]])
            for chunk in chunks
        ],
        axis=1,
    )


def _count_collisions(
    rule: MinHashConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the members of each tile's pairs that meet the collision threshold. Left members list their partners."""
    schema = pa.schema(
        {
            "tile": pa.int64(),
            "node": pa.int64(),
            "part": pa.int64(),
            "partners": pa.list_(pa.int64()),
        }
    )
    min_collisions = rule.min_collisions
    for batch in iter_with_memory_release(batches):
        members, output_rows = batch["members"].flatten(), []
        node, part, side, rank = (
            members.field(name).to_numpy() for name in ("node", "part", "side", "rank")
        )
        hashes = members.field("lists").flatten().to_numpy()
        n_lists = members.field("lists").value_lengths().to_numpy()
        offsets = np.append(0, np.cumsum(n_lists))
        for tile, span in zip(
            batch["tile"].to_pylist(), list_spans(batch["members"]), strict=True
        ):
            lists = np.zeros((span.stop - span.start, rule.n_hashes), np.int64)
            lists[np.arange(rule.n_hashes) < n_lists[span, None]] = hashes[
                offsets[span.start] : offsets[span.stop]
            ]
            left, right = _tile_pairs(
                lists, rank[span], side[span], part[span], min_collisions
            )
            for member in {*left.tolist(), *right.tolist()}:
                member_fields = {"node": node[span][member], "part": part[span][member]}
                output_rows.append(
                    {
                        "tile": tile,
                        **member_fields,
                        "partners": node[span][right[left == member]],
                    }
                )
        yield pa.RecordBatch.from_pylist(output_rows, schema)


def _meets_jaccard_threshold(
    shingles: np.ndarray, other: np.ndarray, percent: int
) -> bool:
    intersection_size = np.count_nonzero(
        other.take(other.searchsorted(shingles), mode="clip") == shingles
    )
    return 100 * intersection_size >= percent * (
        len(shingles) + len(other) - intersection_size
    )


def _verify_pairs(
    rule: MinHashConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield edges between components by exact Jaccard similarity, skipping pairs already connected in the tile."""
    for batch in iter_with_memory_release(batches):
        members, edges = batch["members"].flatten(), []
        nodes, parts = (members.field(name).to_numpy() for name in ("node", "part"))
        shingle_iter = _shingle_sets(members.field("text"), rule.shingle_words)
        for span in list_spans(batch["members"]):
            index_by_node = {
                node: index for index, node in enumerate(nodes[span].tolist())
            }
            sets = [next(shingle_iter) for _ in index_by_node]
            part = parts[span].copy()
            for left, partners in enumerate(
                members.field("partners")[span].to_pylist()
            ):
                for right in map(index_by_node.get, partners):
                    if part[left] != part[right] and _meets_jaccard_threshold(
                        sets[left], sets[right], rule.percent
                    ):
                        edges.append({"src": part[left], "dst": part[right]})
                        part[part == part[right]] = part[left]
        yield pa.RecordBatch.from_pylist(
            edges, pa.schema({"src": pa.int64(), "dst": pa.int64()})
        )


def _group_by_tile(members: DataFrame, *columns: str) -> DataFrame:
    """Collect each tile's ``members`` in sorted order so retried tasks emit pairs deterministically."""
    sorted_members = F.sort_array(
        F.collect_list(F.struct("node", "part", *columns))
    ).alias("members")
    return members.repartition("tile").groupBy("tile").agg(sorted_members)


def _links(
    tiles: DataFrame, candidates: DataFrame, texts: DataFrame, rule: MinHashConfig
) -> DataFrame:
    """Return verified ``(src, dst)`` edges between the components paired in the tiles."""
    schema = "tile BIGINT, node BIGINT, part BIGINT, partners ARRAY<BIGINT>"
    collisions = _group_by_tile(tiles, "side", "rank", "lists").mapInArrow(
        partial(_count_collisions, rule), schema
    )
    members = materialize(collisions.join(candidates.select("node", "key"), "node"))
    member_texts = filter_by_keys(
        texts.select("key", "text"), members.select("key")
    ).dropDuplicates(["key"])
    with_texts = _group_by_tile(
        skew_join(members, member_texts, ["key"]), "partners", "text"
    )
    return materialize(
        with_texts.mapInArrow(partial(_verify_pairs, rule), "src BIGINT, dst BIGINT")
    )


def _with_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    labelled = nodes.join(connected_components(edges), "node", "left")
    return labelled.withColumn("part", F.coalesce("component", "node")).drop(
        "component"
    )


def _compute_dedup_decisions(docs: DataFrame, rule: MinHashConfig) -> DataFrame:
    texts = select_texts(docs).select("doc_id", row_key(), "text")
    schema = "doc_id BIGINT, key STRUCT<id: BIGINT, variant: BIGINT>, n_shingles BIGINT, digest BINARY"
    signatures = prepare_for_python(texts).mapInArrow(
        partial(_compute_signatures, rule), f"{schema}, signature BINARY"
    )
    rows = materialize(signatures.withColumn("node", F.monotonically_increasing_id()))
    nonempty_docs = rows.filter(F.col("n_shingles") > 0)
    empty_docs = rows.filter(F.col("n_shingles") == 0)

    # Deduplicate identical shingle sets so only one representative of each enters the candidate search.
    aggs = F.min("node").alias("node"), F.min(F.struct("key", "doc_id")).alias("first")
    unique_sets, n_sets = materialize_and_count(
        nonempty_docs.groupBy("digest").agg(*aggs)
    )
    duplicate_nodes = nonempty_docs.select("node").join(unique_sets, "node", "anti")
    candidates = _find_candidates(
        filter_by_keys(nonempty_docs, duplicate_nodes, "anti"), n_sets, rule
    )
    edges = _links(_star_tiles(candidates, rule), candidates, texts, rule)
    candidates = materialize(_with_components(candidates, edges))
    edges = edges.union(
        _links(_posting_list_tiles(candidates, rule), candidates, texts, rule)
    )

    unique_sets = materialize(_with_components(unique_sets, edges))
    canonical_docs = materialize(
        unique_sets.groupBy("part").agg(F.min("first").alias("keeper"))
    )
    canonical_by_digest = materialize(
        skew_join(unique_sets, canonical_docs, ["part"]).select("digest", "keeper")
    )
    is_canonical = F.col("key") == F.col("keeper.key")
    decisions = skew_join(
        nonempty_docs.drop("signature"), canonical_by_digest, ["digest"]
    ).select(
        "key",
        "doc_id",
        "n_shingles",
        F.col("keeper.doc_id").alias("component_id"),
        is_canonical.alias("kept"),
    )
    return decisions.union(
        empty_docs.select("key", "doc_id", "n_shingles", "doc_id", F.lit(True))
    )


def find_near_duplicates(
    docs: DataFrame, rule: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` per row. The smallest id in each connected component is kept.

    Words are split on ASCII whitespace with A-Z lowercased, and shingles are compared by 64-bit hash. Texts with no
    words, including nulls, match nothing and are always kept. Null ids sort last. Duplicate rows get the same
    decision, and rows with the same id but different texts are treated as different documents.
    """
    return materialize_result(
        docs.sparkSession, lambda: _compute_dedup_decisions(docs, rule).drop("key")
    )


def drop_near_duplicates(
    docs: DataFrame, rule: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return the row that ``find_near_duplicates`` keeps for each component, only once even if it is duplicated."""
    decisions = materialize_result(
        docs.sparkSession,
        lambda: _compute_dedup_decisions(docs, rule).select("key", "kept"),
    )
    return filter_kept_documents(docs, decisions)
