"""Top-k, row numbering and order statistics that avoid sorting an entire group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmario.operators.joins import skew_join
from firmario.workspace import materialize, materialize_if_large

# monotonically_increasing_id() stores the row position within a partition in this many low bits.
_POSITION_BITS = 33
_SKETCH_ACCURACY = 10_000


def top_k(
    df: DataFrame, order_by: Sequence[Column], k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``k`` rows, overall or per group, with a 1-based row number in a new ``place`` column.

    For ``k`` up to 1,000, Spark keeps only ``k`` rows per group and task before the shuffle.
    """
    candidates = df if by else df.orderBy(*order_by).limit(k)
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return candidates.withColumn("place", row_number).filter(F.col("place") <= k)


def greatest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the greatest ``order_by`` values. Nulls sort lowest."""
    return top_k(df, [F.desc(column) for column in order_by], 1, by=keys).drop("place")


def assign_serial_ids(
    df: DataFrame, order_by: Sequence[str], id_col: str = "id"
) -> DataFrame:
    """Prepend a column of sequential IDs from 1 to N, ordered by the ``order_by`` columns.

    Rows are range-partitioned, numbered within each partition, then offset by the row count of earlier partitions.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    numbered = materialize(
        sorted_df.withColumn("_position", F.monotonically_increasing_id())
    )
    numbered = numbered.withColumn("_range", F.shiftright("_position", _POSITION_BITS))
    rows_before = F.sum("count").over(Window.orderBy("_range")) - F.col("count")
    # There is only one row per partition, so the unpartitioned window and the broadcast stay small.
    offsets = (
        numbered.groupBy("_range")
        .count()
        .select("_range", (rows_before + 1).alias("_start"))
    )
    serial_id = F.col("_start") + F.col("_position") % (1 << _POSITION_BITS)
    return numbered.join(F.broadcast(offsets), "_range").select(
        serial_id.alias(id_col), *df.columns
    )


def with_lower_median(
    df: DataFrame,
    by: Sequence[str],
    column: str,
    output_col: str,
    aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Compute the given aggregates and the exact lower median of a numeric column for each group.

    A quantile sketch first gives lower and upper bounds for the median. Values outside the bounds are only
    counted, so the final sort handles a few ten-thousandths of each group.
    """
    value = F.col(column).cast("double")
    margin = 3 / _SKETCH_ACCURACY
    rows = df.withColumn("_group", F.struct(*by))
    bounds = F.percentile_approx(value, [0.5 - margin, 0.5 + margin], _SKETCH_ACCURACY)
    groups = materialize(
        rows.groupBy("_group").agg(bounds.alias("_bracket"), *aggregates)
    )

    values = rows.select("_group", column).dropna(subset=column)
    with_bounds = skew_join(values, groups.select("_group", "_bracket"), ["_group"])
    bucket = (
        F.when(value < F.col("_bracket")[0], -1)
        .when(value > F.col("_bracket")[1], 1)
        .otherwise(0)
    )
    grouped = with_bounds.groupBy(
        "_group",
        bucket.alias("_side"),
        F.when(bucket == 0, F.col(column)).alias(output_col),
    )
    window = Window.partitionBy("_group")
    reaches_median = 2 * F.sum("count").over(
        window.orderBy("_side", output_col)
    ) >= F.sum("count").over(window)
    upper_half = (
        grouped.count().withColumn("_reached", reaches_median).filter("_reached")
    )
    medians = upper_half.groupBy("_group").agg(F.min(output_col).alias(output_col))
    return groups.join(medians, "_group", "left").select(
        "_group.*", *groups.columns[2:], output_col
    )


def count_rows_before(df: DataFrame, by: Sequence[str], order_col: str) -> DataFrame:
    """For each group and ``order_col`` value, count the group's earlier rows (``n_before``) and total (``n_total``).

    The window runs over distinct values rather than rows, so ``order_col`` should be coarse-grained, such as a date.
    """
    window = Window.partitionBy(*by)
    n_before = F.sum("count").over(window.orderBy(order_col)) - F.col("count")
    counts = df.groupBy(*by, order_col).count()
    return counts.select(
        *by,
        order_col,
        n_before.alias("n_before"),
        F.sum("count").over(window).alias("n_total"),
    )


def running_max(
    df: DataFrame, by: Sequence[str], ts_col: str, column: str
) -> DataFrame:
    """Compute each group's running maximum of ``column`` up to and including each distinct timestamp in ``ts_col``.

    One window runs across days and another within each day, so a skewed group is never sorted in a single task.
    """
    maxima = (
        df.groupBy(*by, ts_col)
        .agg(F.max(column).alias(column))
        .withColumn("_day", F.to_date(ts_col))
    )
    maxima = materialize_if_large(maxima)
    prior_days_window = (
        Window.partitionBy(*by)
        .orderBy("_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    daily_max = maxima.groupBy(*by, "_day").agg(F.max(column).alias("_daily"))
    prior_max = daily_max.select(
        *by, "_day", F.max("_daily").over(prior_days_window).alias("_before")
    )
    intraday_max = F.max(column).over(Window.partitionBy(*by, "_day").orderBy(ts_col))
    return maxima.join(prior_max, [*by, "_day"]).select(
        *by, ts_col, F.greatest(intraday_max, "_before").alias(column)
    )


def with_latest_before(
    df: DataFrame, events: DataFrame, by: Sequence[str], order_col: str, column: str
) -> DataFrame:
    """As-of join: add ``column`` from the group's latest event with a strictly smaller ``order_col``.

    Unmatched rows are dropped, and ties between events resolve to the greatest value. The window runs over
    distinct ``order_col`` values, such as dates, which avoids a many-to-many join of rows and events.
    """
    lookup_keys = df.select(*by, order_col).withColumn("_asked", F.lit(True))
    combined = events.select(*by, order_col, column).unionByName(
        lookup_keys, allowMissingColumns=True
    )
    timeline = combined.groupBy(*by, order_col).agg(
        F.max(column).alias(column), F.max("_asked").alias("_asked")
    )
    prior_window = (
        Window.partitionBy(*by)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    lookup = (
        timeline.withColumn(column, F.last(column, ignorenulls=True).over(prior_window))
        .dropna()
        .drop("_asked")
    )
    return skew_join(df, materialize_if_large(lookup), [*by, order_col])
