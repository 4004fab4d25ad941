"""Look up per-document hashes in sharded tables, using a broadcast for small tables and a shuffle for large ones."""

from __future__ import annotations

import mmap
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmario.llm.arrays import find_runs, iter_text_blocks
from firmario.llm.shards import assign_shards, shard_spans
from firmario.operators.frames import union_all
from firmario.sizing import task_count
from firmario.workspace import materialize, materialize_with_shuffle_cleanup

BROADCAST_CONFIG_KEY = "spark.firmario.llm.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 256 << 20
# Prefix of the broadcast payload. Its length aligns the shards to an 8-byte boundary in the executor's file.
_SHARDS_MARKER = b"lookup-shards"
_BLOCKS_PER_REPLICA = 4
# Requests and responses are larger than the text, so only one wave of them is kept on disk at a time.
_MAX_WAVES = 3
_MESSAGE_SCHEMA = "block BIGINT, lookup BIGINT, shard BIGINT, numbers ARRAY<BIGINT>"

# Takes a shard's data (possibly empty) and sorted hashes, and returns one 64-bit integer per hash.
Probe = Callable[[bytes, np.ndarray], np.ndarray]
# Takes a block of documents and returns the hashes to look up per table, plus a callback that builds the result.
LookupQuery = Callable[
    [pa.RecordBatch], tuple[Sequence[np.ndarray], Callable[..., pa.RecordBatch]]
]
# The shard count and probe function of each table.
_ShardReaders = Sequence[tuple[int, Probe]]


@dataclass(frozen=True)
class ShardedTable:
    """A lookup table keyed by hash: materialized ``(shard, data)`` rows and the function that probes them."""

    shards: DataFrame
    n_shards: int
    probe: Probe


def store_exactly(hashes: np.ndarray, values: np.ndarray) -> bytes:
    """Serialize sorted hashes and their values into a lossless shard."""
    return hashes.tobytes() + values.astype(np.int64).tobytes()


def probe_exactly(data: bytes, wanted: np.ndarray) -> np.ndarray:
    """Look up hashes in a shard written by ``store_exactly``, returning 0 for missing hashes."""
    if not data:
        return np.zeros(len(wanted), np.int64)
    hashes, values = np.frombuffer(data, np.uint64).reshape(2, -1)
    indices = np.minimum(np.searchsorted(hashes, wanted), len(hashes) - 1)
    return np.where(hashes[indices] == wanted, values.view(np.int64)[indices], 0)


def map_with_lookups(
    texts: DataFrame, tables: Sequence[ShardedTable], question: LookupQuery, schema: str
) -> DataFrame:
    """Run a lookup query against the tables for each block of texts.

    The tables are broadcast if their total size is at most ``spark.firmario.llm.maxBroadcastBytes``. Otherwise each
    block's distinct hashes are shuffled to the matching shards. Both strategies return the same rows.
    """
    max_broadcast_bytes = int(
        texts.sparkSession.conf.get(BROADCAST_CONFIG_KEY, str(DEFAULT_BROADCAST_BYTES))
    )
    shards = union_all(
        table.shards.select(
            F.lit(table_id).cast("long").alias("lookup"),
            F.col("shard").cast("long"),
            "data",
        )
        for table_id, table in enumerate(tables)
    )
    n_bytes = shards.agg(F.sum(F.octet_length("data"))).first()[0] or 0
    strategy = (
        _map_with_broadcast if n_bytes <= max_broadcast_bytes else _map_with_shuffle
    )
    return strategy(
        texts,
        shards,
        [(table.n_shards, table.probe) for table in tables],
        question,
        schema,
    )


def _mmap_broadcast(broadcast: Broadcast) -> memoryview:
    """Return the broadcast bytes, memory-mapping the executor's file if available so its workers share one copy."""
    if not getattr(broadcast, "_path", None):
        return memoryview(broadcast.value)
    with open(broadcast._path, "rb") as file:
        mapped = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
    start = mapped.find(_SHARDS_MARKER, 0, 64)
    return memoryview(mapped)[start:] if start >= 0 else memoryview(broadcast.value)


def _map_with_broadcast(
    texts: DataFrame,
    shards: DataFrame,
    readers: _ShardReaders,
    question: LookupQuery,
    schema: str,
) -> DataFrame:
    payload = bytearray(_SHARDS_MARKER)
    shard_slices = {}
    for row in shards.toLocalIterator():
        shard_slices[row.lookup, row.shard] = slice(
            len(payload), len(payload) + len(row.data)
        )
        payload += row.data
    broadcast = texts.sparkSession.sparkContext.broadcast(payload)

    def look_up(data: memoryview, table_id: int, hashes: np.ndarray) -> np.ndarray:
        n_shards, probe = readers[table_id]
        unique_hashes, inverse = np.unique(hashes, return_inverse=True)
        values = np.zeros(len(unique_hashes), np.int64)
        for shard, span in shard_spans(assign_shards(unique_hashes, n_shards)):
            values[span] = probe(
                data[shard_slices.get((table_id, shard), slice(0))], unique_hashes[span]
            )
        return values[inverse]

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        data = _mmap_broadcast(broadcast)
        for hashes_by_table, build_result in map(question, iter_text_blocks(batches)):
            yield build_result(
                *[
                    look_up(data, table_id, hashes)
                    for table_id, hashes in enumerate(hashes_by_table)
                ]
            )

    return texts.mapInArrow(map_partition, schema)


def _serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(
            sink, block.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
        ) as writer:
            writer.write_batch(block)
        yield pa.record_batch({"rows": [sink.getvalue().to_pybytes()]})


def _deserialize_block(serialized: pa.BinaryScalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(serialized.as_py()).read_next_batch()


def _build_lookup_requests(
    readers: _ShardReaders, question: LookupQuery, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one request per block, table and shard, containing the sorted distinct hashes to look up."""
    for batch in batches:
        for block_id, serialized in zip(
            batch["block"].to_pylist(), batch["rows"], strict=True
        ):
            for table_id, hashes in enumerate(
                question(_deserialize_block(serialized))[0]
            ):
                unique_hashes, _ = np.unique(hashes, return_counts=True)
                shard_ids = assign_shards(unique_hashes, readers[table_id][0]).astype(
                    np.int64
                )
                starts, _ = find_runs(shard_ids)
                request_keys = {
                    "block": np.full_like(starts, block_id),
                    "lookup": np.full_like(starts, table_id),
                }
                payload = pa.ListArray.from_arrays(
                    np.append(starts, len(unique_hashes)), unique_hashes.view(np.int64)
                )
                yield pa.record_batch(
                    {**request_keys, "shard": shard_ids[starts], "numbers": payload}
                )


def _probe_shard(
    readers: _ShardReaders, requests: pa.Table, shard: pa.Table
) -> pa.Table:
    """Return the requests for one shard with each hash replaced by its value."""
    _, probe = readers[(requests if requests.num_rows else shard)["lookup"][0].as_py()]
    hash_lists = requests["numbers"].combine_chunks()
    unique_hashes, inverse = np.unique(
        hash_lists.flatten().to_numpy().view(np.uint64), return_inverse=True
    )
    values = probe(b"".join(shard["data"].to_pylist()), unique_hashes)[inverse]
    value_lists = pa.ListArray.from_arrays(
        np.append(0, np.cumsum(hash_lists.value_lengths())), values
    )
    return requests.select(["block", "lookup", "shard"]).append_column(
        "numbers", value_lists
    )


def _apply_lookup_responses(
    question: LookupQuery, block: pa.Table, replies: pa.Table
) -> pa.Table:
    """Build one block's result from its lookup responses."""
    hashes_by_table, build_result = question(_deserialize_block(block["rows"][0]))
    values = []
    for table_id, hashes in enumerate(hashes_by_table):
        value_lists = replies.filter(pc.field("lookup") == table_id).sort_by("shard")[
            "numbers"
        ]
        values.append(
            pc.list_flatten(value_lists).to_numpy()[
                np.unique(hashes, return_inverse=True)[1]
            ]
        )
    return pa.table(build_result(*values))


def _map_with_shuffle(
    texts: DataFrame,
    shards: DataFrame,
    readers: _ShardReaders,
    question: LookupQuery,
    schema: str,
) -> DataFrame:
    # Materialize the blocks so retried tasks build requests and apply responses for the same rows. Limit Parquet
    # row groups to a few of these large values, because Spark reads thousands of rows from a group at a time.
    serialized = texts.mapInArrow(_serialize_blocks, "rows BINARY").withColumn(
        "block", F.monotonically_increasing_id()
    )
    parquet_options = {
        "parquet.block.size": str(16 << 20),
        "parquet.page.size.row.check.min": "1",
    }
    blocks = materialize(serialized, **parquet_options)
    n_blocks = blocks.count()
    n_waves = min(_MAX_WAVES, n_blocks // task_count(blocks) + 1)
    # Replicate tables that have few shards relative to the block count, to bound the request volume per task.
    replicas_per_table = [
        n_blocks // (n_waves * n_shards * _BLOCKS_PER_REPLICA) + 1
        for n_shards, _ in readers
    ]
    n_replicas = F.lit(replicas_per_table)[F.col("lookup")].cast("long")
    replicas = shards.withColumn(
        "replica", F.explode(F.sequence(F.lit(0), n_replicas - 1))
    )
    group_keys = ["lookup", "shard", "replica"]

    def process_wave(wave: int) -> DataFrame:
        wave_blocks = blocks.filter(F.pmod(F.hash("block"), F.lit(n_waves)) == wave)
        requests = wave_blocks.mapInArrow(
            partial(_build_lookup_requests, readers, question), _MESSAGE_SCHEMA
        )
        requests = requests.withColumn(
            "replica", F.pmod(F.xxhash64("block"), n_replicas)
        ).groupBy(*group_keys)
        replies = requests.cogroup(replicas.groupBy(*group_keys)).applyInArrow(
            partial(_probe_shard, readers), _MESSAGE_SCHEMA
        )
        cogrouped = wave_blocks.groupBy("block").cogroup(replies.groupBy("block"))
        return materialize_with_shuffle_cleanup(
            cogrouped.applyInArrow(partial(_apply_lookup_responses, question), schema)
        )

    return union_all(map(process_wave, range(n_waves)))
