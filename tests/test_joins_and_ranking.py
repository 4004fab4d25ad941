import random
import statistics

import pytest
from pyspark.sql import functions as F

from firmario.operators import joins
from firmario.operators.frames import literal_frame
from firmario.operators.joins import join_children, join_many_to_many, skew_join
from firmario.operators.ranking import assign_serial_ids, top_k, with_lower_median
from tests.comparison import assert_same_rows
from tests.support import get_query_plan, settings


def make_keyed_df(spark, keys, value_column):
    return literal_frame(
        spark,
        [(key, i % 3) for i, key in enumerate(keys)],
        f"key STRING, {value_column} INT",
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, how):
    skewed_df = make_keyed_df(
        spark, ["hot"] * 60 + [None] * 30 + ["unmatched"] * 20 + ["cold", "alone"], "a"
    )
    lookup_df = make_keyed_df(spark, ["hot", "hot", "cold", "other", None], "b")
    joined_df = skew_join(skewed_df, lookup_df, ["key"], how)
    assert "_salt" in get_query_plan(joined_df)
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", how))


def test_join_children_handles_skew_on_either_side(spark, as_if_large):
    parents_df = make_keyed_df(
        spark, ["left"] * 40 + ["both"] * 20 + ["right", "cold", None], "a"
    )
    children_df = make_keyed_df(
        spark, ["right"] * 40 + ["both"] * 30 + ["left", "cold", None], "b"
    )
    assert_same_rows(
        join_children(parents_df, children_df, ["key"]),
        parents_df.join(children_df, "key"),
    )


def test_skew_join_spreads_identical_hot_key_rows_across_partitions(spark, as_if_large):
    skewed_df = spark.range(0, 8000, numPartitions=16).select(
        F.least("id", F.lit(1)).alias("key")
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = skew_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        assert (
            joined_df.groupBy(F.spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
            < 4000
        )


def test_many_to_many_join_parallelizes_hot_key_from_single_partition(spark):
    df = spark.range(0, 6000, numPartitions=1).selectExpr("id div 6000", "id")
    pairs_df = join_many_to_many(df.toDF("key", "a"), df.toDF("key", "b"), ["key"])
    partition_counts_df = pairs_df.groupBy(F.spark_partition_id()).count()
    n_pairs, max_partition_rows = partition_counts_df.agg(
        F.sum("count"), F.max("count")
    ).first()
    assert n_pairs == 6000**2 and max_partition_rows <= n_pairs / 3


def test_skew_join_salts_hot_keys_beyond_broadcast_limit(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_HOT_KEYS", 3)
    skewed_df = spark.range(0, 1000, numPartitions=1).selectExpr("id % 10 AS key", "id")
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_rows = (
            skew_join(skewed_df, spark.range(10).toDF("key"), ["key"])
            .select("key", F.spark_partition_id())
            .collect()
        )
    assert len(joined_rows) == 1000 and all(
        len({partition_id for row_key, partition_id in joined_rows if row_key == key})
        > 2
        for key in range(10)
    )


def test_skew_join_matches_keys_of_different_types(spark, as_if_large):
    skewed_df = spark.range(100).selectExpr("1 AS key")
    assert skew_join(skewed_df, spark.range(3).toDF("key"), ["key"]).count() == 100


def test_exploded_table_is_broadcast_only_within_row_limit(spark):
    exploded_df = spark.range(1).selectExpr("explode(sequence(id, 99)) AS id")
    assert "Broadcast" in get_query_plan(
        join_many_to_many(exploded_df, exploded_df, ["id"], max_broadcast_rows=100)
    )
    assert "Broadcast" not in get_query_plan(
        join_many_to_many(exploded_df, exploded_df, ["id"], max_broadcast_rows=99)
    )


def test_skew_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError):
        skew_join(spark.range(1), spark.range(1), ["id"], "full")


def test_top_k_limits_groups_before_the_shuffle(spark):
    top_df = top_k(
        spark.range(100).withColumn("parity", F.col("id") % 2),
        [F.desc("id")],
        2,
        by=["parity"],
    )
    assert "row_number(), 2, Partial" in get_query_plan(top_df)
    assert_same_rows(top_df, [(99, 1, 1), (97, 1, 2), (98, 0, 1), (96, 0, 2)])


def test_serial_ids_are_consecutive_across_range_partitions(spark):
    rows = [
        (file, row * 7)
        for file, n in [("S10", 700), ("S2", 5), ("S1", 300)]
        for row in range(n)
    ]
    random.Random(1).shuffle(rows)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = assign_serial_ids(
            literal_frame(spark, rows, "file STRING, row BIGINT"), ["file", "row"]
        )
    assert_same_rows(
        numbered_df,
        [(serial_id, *row) for serial_id, row in enumerate(sorted(rows), 1)],
    )
    assert assign_serial_ids(spark.range(0), ["id"], "serial").isEmpty()


def test_lower_median_is_exact_for_large_and_small_groups(spark):
    rng = random.Random(2)
    groups = {
        "large": [rng.randrange(10**9) for _ in range(120_000)],
        "beyond doubles": [10**17 + i for i in range(10)],
        "ties": [5] * 50 + [9] * 50,
        None: [-1],
    }
    rows = [
        (group, value) for group, values in groups.items() for value in [*values, None]
    ] + [("empty", None)]
    medians_df = with_lower_median(
        literal_frame(spark, rows, "g STRING, v BIGINT"), ["g"], "v", "median"
    )
    expected = {
        group: statistics.median_low(values) for group, values in groups.items()
    }
    assert dict(medians_df.collect()) == expected | {"empty": None}
