"""Set overlap joins: find pairs of sets that share multiple members."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmario.functions.text import jaccard
from firmario.operators.joins import join_many_to_many, skew_join
from firmario.sizing import ensure_parallelism
from firmario.workspace import materialize, materialize_if_large


def shared_members(links: DataFrame, min_size: int) -> DataFrame:
    """Return ``(owner, member)`` links whose member is in multiple sets of at least ``min_size``, with the set ``size``.

    Members are wrapped in structs that sort by ascending frequency. ``is_common`` flags members whose frequency
    exceeds the average size of the sets that contain them.
    """
    row_count = F.count("*")
    set_sizes = (
        links.groupBy("owner")
        .agg(row_count.alias("size"))
        .filter(F.col("size") >= min_size)
    )
    with_sizes = materialize_if_large(skew_join(links, set_sizes, ["owner"]))
    member_counts = with_sizes.groupBy("member").agg(
        row_count.alias("count"), (row_count > F.avg("size")).alias("is_common")
    )
    shared_links = skew_join(
        with_sizes, member_counts.filter(F.col("count") > 1), ["member"]
    )
    return materialize(
        shared_links.select(
            "owner", "size", "is_common", F.struct("count", "member").alias("member")
        )
    )


def candidate_pairs(shared_links: DataFrame) -> DataFrame:
    """Return distinct ``(owner_a, size_a, owner_b, size_b)`` candidates from the output of :func:`shared_members`.

    Every pair that shares at least two members is included. Owners match on their rarest shared member. If that
    member is common, the join key combines it with a later member in sort order, so a common member never pairs
    owners that share nothing else.
    """
    single_keys = shared_links.filter(~F.col("is_common")).selectExpr(
        "member AS first", "member AS second", "owner", "size"
    )
    common_members = shared_links.filter("is_common").selectExpr(
        "member AS first", "owner", "size"
    )
    composite_keys = join_many_to_many(
        common_members, shared_links.selectExpr("member AS second", "owner"), ["owner"]
    )
    join_keys = materialize(
        single_keys.unionByName(composite_keys.filter(F.col("first") < F.col("second")))
    )
    left, right = (
        join_keys.toDF("first", "second", f"owner_{side}", f"size_{side}")
        for side in "ab"
    )
    matches = join_many_to_many(left, ensure_parallelism(right), ["first", "second"])
    return (
        matches.filter(F.col("owner_a") < F.col("owner_b"))
        .drop("first", "second")
        .distinct()
    )


def overlapping_sets(
    memberships: DataFrame, owner: str, member: str, min_shared: int = 2
) -> DataFrame:
    """Find all pairs of owners that share at least ``min_shared`` members. Memberships must be distinct.

    Returns ``(owner_a, owner_b, n_shared, overlap)``, where overlap is the Jaccard similarity. Shared members are
    counted by looking up the smaller set's members in the larger, so a large set is never expanded per small match.
    """
    if min_shared < 2:
        raise ValueError(
            "With one shared member, every two sets of a common member would pair"
        )
    links = materialize_if_large(
        memberships.select(owner, member).toDF("owner", "member").dropna()
    )
    shared_links = shared_members(links, min_shared)
    pairs = materialize(candidate_pairs(shared_links))
    owner_members = shared_links.select("owner", "member")
    smaller_owner = F.when(
        F.col("size_a") <= F.col("size_b"), F.col("owner_a")
    ).otherwise(F.col("owner_b"))
    other_owner = F.when(
        F.col("owner") == F.col("owner_a"), F.col("owner_b")
    ).otherwise(F.col("owner_a"))
    probes = join_many_to_many(
        pairs.withColumn("owner", smaller_owner), owner_members, ["owner"]
    ).withColumn("owner", other_owner)
    matches = skew_join(
        materialize_if_large(probes), owner_members, ["owner", "member"], "semi"
    )
    match_counts = (
        matches.groupBy(*pairs.columns)
        .agg(F.count("*").alias("n_shared"))
        .filter(F.col("n_shared") >= min_shared)
    )
    overlap = jaccard(F.col("n_shared"), F.col("size_a"), F.col("size_b"))
    return match_counts.select(
        "owner_a", "owner_b", "n_shared", overlap.alias("overlap")
    )
