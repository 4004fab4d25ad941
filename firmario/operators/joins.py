"""Equi-joins that handle data skew by salting hot keys.

Adaptive query execution (AQE) only splits a skewed join when both sides come directly from a shuffle, which
excludes the common case of joining to an aggregate. These joins instead detect hot keys by sampling and give each
a grid of salt values: every left row is replicated across one grid row, and every right row across one grid
column. Sampling only affects partitioning; the result always matches the unsalted join.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    IntegralType,
    StringType,
    StructType,
)

from firmario.operators.frames import literal_frame, union_all
from firmario.sizing import fits_broadcast, is_small_input, task_count
from firmario.workspace import materialize

HOT_KEY_SETTING = "spark.firmario.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000
# In many-to-many joins, work grows quadratically with the rows per key, so the salting threshold is much lower.
HOT_KEY_ROWS_WHEN_PAIRING = 2_000
# Above this limit, hot keys are materialized and joined without a broadcast hint.
MAX_BROADCAST_HOT_KEYS = 10_000
MAX_BROADCAST_ROWS = 250_000
# Expected number of sampled rows for a key at the hot-key threshold.
_SAMPLED_PER_HOT_KEY = 50
_SIDE_COUNT_COLUMNS = ("_n_left", "_n_right")


def _compute_salt_grids(
    sides: Sequence[DataFrame], keys: Sequence[str], hot_key_rows: int | None = None
) -> DataFrame | None:
    """Return the left and right salt bucket counts for each hot key's ``_hash``, or None if there are no hot keys.

    If only one side is given, it is sampled and salted as the left side.
    """
    spark = sides[0].sparkSession
    configured_threshold = int(
        spark.conf.get(HOT_KEY_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )
    rows_per_task = min(configured_threshold, hot_key_rows or configured_threshold)
    fraction = min(1.0, _SAMPLED_PER_HOT_KEY / rows_per_task)
    sample = union_all(
        df.select(F.xxhash64(*keys).alias("_hash"), F.lit(name).alias("side")).sample(
            fraction, seed=0
        )
        for name, df in zip(_SIDE_COUNT_COLUMNS, sides)
    )

    def estimate_bucket_count(name: str) -> Column:
        n_buckets = F.ceil(
            F.count_if(F.col("side") == name) / (fraction * rows_per_task)
        )
        return F.least(
            F.greatest(n_buckets, F.lit(1)), F.lit(4 * max(map(task_count, sides)))
        ).alias(name)

    grids = (
        sample.groupBy("_hash")
        .agg(*map(estimate_bucket_count, _SIDE_COUNT_COLUMNS))
        .filter("_n_left * _n_right > 1")
    )
    collected_grids = grids.orderBy("_hash").take(MAX_BROADCAST_HOT_KEYS + 1)
    if len(collected_grids) > MAX_BROADCAST_HOT_KEYS:
        return materialize(grids)
    return (
        F.broadcast(literal_frame(spark, collected_grids, grids.schema))
        if collected_grids
        else None
    )


def _is_deterministic_type(data_type: DataType) -> bool:
    """Return whether values of this type are stable across task retries, unlike float sums or collected arrays."""
    if isinstance(data_type, StructType):
        return all(_is_deterministic_type(field.dataType) for field in data_type)
    return isinstance(data_type, IntegralType | StringType | BinaryType | DateType)


def _with_salt(
    rows: DataFrame, keys: Sequence[str], grids: DataFrame, is_left: bool
) -> DataFrame:
    n_buckets, n_replicas = (
        F.coalesce(name, F.lit(1))
        for name in (_SIDE_COUNT_COLUMNS if is_left else reversed(_SIDE_COUNT_COLUMNS))
    )
    # Hashing the values spreads a key's rows within an input partition; the partition id spreads duplicate rows.
    hash_columns = [
        F.col(f"`{field.name}`")
        for field in rows.schema
        if _is_deterministic_type(field.dataType)
    ]
    bucket = F.when(
        n_buckets > 1,
        F.pmod(F.xxhash64(F.spark_partition_id(), *hash_columns), n_buckets),
    ).otherwise(0)
    offset, stride = (bucket * n_replicas, F.lit(1)) if is_left else (bucket, n_buckets)
    with_grids = rows.join(grids, F.xxhash64(*keys) == F.col("_hash"), "left")
    replicated = with_grids.withColumn(
        "_copy", F.explode(F.sequence(F.lit(0), n_replicas - 1))
    )
    return replicated.select(
        *rows.columns, (offset + F.col("_copy") * stride).alias("_salt")
    )


def _shuffle_join(
    left: DataFrame,
    right: DataFrame,
    grids: DataFrame | None,
    keys: Sequence[str],
    how: str = "inner",
    n_tasks: int | None = None,
) -> DataFrame:
    """Run a sort-merge join, salting each hot key according to its grid."""
    # Equal keys of different types have different hashes, and would get different salts.
    if grids is None or left.select(*keys).dtypes != right.select(*keys).dtypes:
        return left.join(right.hint("merge"), list(keys), how)
    left, right = _with_salt(left, keys, grids, True), _with_salt(
        right, keys, grids, False
    )
    if n_tasks:
        left, right = (
            side.repartition(n_tasks, *keys, "_salt") for side in (left, right)
        )
    return left.join(right.hint("merge"), [*keys, "_salt"], how).drop("_salt")


class SkewedTable:
    """A table with potentially skewed join keys, sampled at most once across all of its joins."""

    def __init__(self, rows: DataFrame, keys: Sequence[str]) -> None:
        self.rows = rows
        self.keys = list(keys)
        self._is_small = is_small_input(rows)

    @cached_property
    def _grids(self) -> DataFrame | None:
        return _compute_salt_grids([self.rows], self.keys)

    def join(self, other: DataFrame, how: str = "inner") -> DataFrame:
        """Run an inner, left, semi or anti join with a table that has few rows per key."""
        if how not in ("inner", "left", "semi", "anti"):
            raise ValueError(f"A {how} join would repeat the copied rows")
        if self._is_small or fits_broadcast(other) or self._grids is None:
            return self.rows.join(other, self.keys, how)
        return _shuffle_join(self.rows, other, self._grids, self.keys, how)


def skew_join(
    many: DataFrame, few: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed table with one that has few rows per key."""
    return SkewedTable(many, keys).join(few, how)


def join_children(
    parent: DataFrame, child: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join parent and child rows on non-null keys; either side may be skewed."""
    parent = parent.dropna(subset=list(keys))
    child = child.dropna(subset=list(keys))
    if (
        (is_small_input(parent) and is_small_input(child))
        or fits_broadcast(parent)
        or fits_broadcast(child)
    ):
        return parent.join(child, list(keys))
    return _shuffle_join(
        parent, child, _compute_salt_grids([parent, child], keys), keys
    )


def join_many_to_many(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Inner join narrow tables that both have duplicate keys, such as exploded terms; ``left`` is the smaller side.

    Spark's size estimate ignores the rows added by an explode, so rows are counted before broadcasting.
    """
    if fits_broadcast(left):
        n_rows, max_rows_per_key = (
            left.groupBy(*keys)
            .count()
            .agg(F.sum("count"), F.max("count"))
            .fillna(0)
            .first()
        )
        if (
            n_rows <= max_broadcast_rows
            and max_rows_per_key <= HOT_KEY_ROWS_WHEN_PAIRING
        ):
            return F.broadcast(left).join(right, list(keys))
    # Small inputs can produce many output rows, so AQE must not coalesce the salted partitions.
    n_tasks = 4 * max(task_count(left), task_count(right))
    grids = _compute_salt_grids([left, right], keys, HOT_KEY_ROWS_WHEN_PAIRING)
    return _shuffle_join(left, right, grids, keys, n_tasks=n_tasks)
