"""Pack tokenized pieces into training sequences using histogram-based bin packing."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmario.llm.patterns import Pattern, plan_patterns
from firmario.operators.ranking import assign_serial_ids
from firmario.workspace import materialize

# Longer sequences use length buckets several tokens wide, which bounds the size of the histogram and the plan.
MAX_LENGTH_CLASSES = 2048


def _slot_runs(plan: Counter[Pattern]) -> np.ndarray:
    """Run-length encode the plan's slots, sorted by length, as first slot, first sequence and slots per sequence."""
    runs, first_sequence = [], 0
    for pattern, n_sequences in plan.items():
        runs += [(length, n * n_sequences, first_sequence, n) for length, n in pattern]
        first_sequence += n_sequences
    _, n_slots, first_sequences, slots_per_sequence = (
        np.array(sorted(runs), np.int64).reshape(-1, 4).T
    )
    return np.stack([np.cumsum(n_slots) - n_slots, first_sequences, slots_per_sequence])


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign a ``sequence_id`` and an ``offset`` within it to each row with ``doc_id``, ``piece`` and ``length``.

    Sequences hold at most ``capacity`` tokens without gaps; a length outside 1 to ``capacity`` raises ``ValueError``.
    Only the length histogram is collected to the driver. Pieces get serial ids in length order, and the id alone
    determines the slot, so a common length does not become a hot key. Ties are broken by ``doc_id`` and ``piece``,
    and duplicate rows get separate slots. Existing ``sequence_id`` and ``offset`` columns are replaced; all other
    columns pass through.
    """
    rows = pieces.drop("sequence_id", "offset").select(F.struct("*").alias("row"))
    rows = materialize(rows.withColumn("row_id", F.monotonically_increasing_id()))
    bucket_width = math.ceil(capacity / MAX_LENGTH_CLASSES)
    length = F.col("length")
    n_buckets = capacity // bucket_width
    bucket = F.when(
        length.between(1, capacity),
        F.least(F.ceil(length / bucket_width), F.lit(n_buckets)),
    ).otherwise(0)
    bucketed = rows.select(
        "row_id", "row.doc_id", "row.piece", "row.length"
    ).withColumn("size", bucket)
    histogram = np.zeros(n_buckets + 1, np.int64)
    for bucket_id, count in bucketed.groupBy("size").count().collect():
        histogram[bucket_id] = count
    if histogram[0]:
        raise ValueError(
            f"{histogram[0]} pieces do not have a length from 1 to {capacity}"
        )
    slot_runs = pieces.sparkSession.sparkContext.broadcast(
        _slot_runs(plan_patterns(histogram))
    )

    def look_up_sequence_ids(serial_ids: pa.Array) -> pa.Array:
        first_slots, first_sequences, slots_per_sequence = slot_runs.value
        slots = serial_ids.to_numpy() - 1
        run_idx = np.searchsorted(first_slots, slots, "right") - 1
        return pa.array(
            first_sequences[run_idx]
            + (slots - first_slots[run_idx]) // slots_per_sequence[run_idx]
        )

    numbered = assign_serial_ids(
        bucketed, ["size", "doc_id", "piece", "row_id"], "serial"
    )
    with_sequence_ids = numbered.withColumn(
        "sequence_id", F.arrow_udf(look_up_sequence_ids, "BIGINT")("serial")
    )
    offset = (
        F.sum(length).over(Window.partitionBy("sequence_id").orderBy(F.desc("serial")))
        - length
    )
    assignments = with_sequence_ids.select(
        "row_id", "sequence_id", offset.alias("offset")
    )
    return rows.join(assignments, "row_id").select("row.*", "sequence_id", "offset")


def build_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the token ``ids`` of packed pieces into one ``sequence_id, ids, doc_ids, offsets`` row per sequence."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            F.flatten("pieces.ids").alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )
