"""Size estimates for broadcast, skew handling and parallelism decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame

SMALL_INPUT_SETTING = "spark.firmario.smallInputBytes"
DEFAULT_SMALL_INPUT_BYTES = 16 << 20
# Below this input size per core, most cores would have no row group to read.
_MIN_BYTES_PER_CORE = 8 << 20


def input_bytes(df: DataFrame) -> int:
    """Return the total stored size of the DataFrame's sources, treating unknown sizes as very large."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def is_small_input(df: DataFrame) -> bool:
    """Return whether the input is small enough for a single task to easily process even the most skewed key."""
    threshold = int(
        df.sparkSession.conf.get(SMALL_INPUT_SETTING, str(DEFAULT_SMALL_INPUT_BYTES))
    )
    return input_bytes(df) < threshold


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for the DataFrame is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) <= threshold
    )


def task_count(df: DataFrame) -> int:
    """Return the target task count: one per core, or the shuffle partition count if higher and the input is large."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    if is_small_input(df):
        return n_cores
    return max(n_cores, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def ensure_parallelism(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition across all cores before expensive per-row work, unless the input has enough row groups."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(n_cores, *partition_cols)
        if input_bytes(df) < n_cores * _MIN_BYTES_PER_CORE
        else df
    )
