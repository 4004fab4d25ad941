"""Split candidate groups into tiles of bounded size that cover every required pairwise comparison."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmario.operators.joins import skew_join
from firmario.workspace import materialize


def assign_tiles(members: DataFrame, row_weight: Column, block_size: int) -> DataFrame:
    """Replicate each ``(group, node, part, ...)`` row once per ``tile`` it belongs to, with its ``side`` in that tile.

    Nodes in the same part need no comparison. Any two nodes of a group from different parts are paired in exactly
    one tile. A group whose total ``row_weight`` exceeds two blocks is split into blocks of about ``block_size``,
    and each tile is a pair of blocks. Blocks of the largest part are never paired with each other, so the cost
    is linear in the size of a large cluster of duplicates.
    """
    parts = members.groupBy("group", "part").agg(F.sum(row_weight).alias("load"))
    aggregates = F.sum("load").alias("total"), F.max(F.struct("load", "part")).alias(
        "largest"
    )
    groups = (
        parts.groupBy("group")
        .agg(*aggregates)
        .filter(F.col("total") > F.col("largest.load"))
    )
    needs_split = F.col("total") > 2 * block_size
    layouts = groups.select(
        "group",
        F.when(needs_split, F.col("largest.part")).alias("settled_part"),
        F.when(needs_split, F.ceil(F.col("largest.load") / block_size))
        .otherwise(0)
        .alias("n_settled"),
        F.when(
            needs_split, F.ceil((F.col("total") - F.col("largest.load")) / block_size)
        )
        .otherwise(1)
        .alias("n_open"),
    )
    n_other = F.col("n_open")
    n_largest = F.col("n_settled")
    node_hash = F.xxhash64("node")
    in_largest_part = F.col("part") == F.col("settled_part")
    block = F.when(in_largest_part, n_other + F.pmod(node_hash, n_largest)).otherwise(
        F.pmod(node_hash, n_other)
    )
    paired_blocks = F.sequence(
        F.lit(0), F.when(in_largest_part, n_other).otherwise(n_other + n_largest) - 1
    )
    with_layout = skew_join(members, materialize(layouts), ["group"])
    replicated = with_layout.select(
        *members.columns, block.alias("block"), F.explode(paired_blocks).alias("other")
    )
    tile = F.xxhash64("group", F.least("block", "other"), F.greatest("block", "other"))
    side = F.signum(F.col("block") - F.col("other")).cast("int")
    return replicated.select(*members.columns, tile.alias("tile"), side.alias("side"))
