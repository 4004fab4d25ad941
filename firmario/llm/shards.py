"""Shuffle large volumes of 64-bit hashes, such as one per word of a corpus.

One Spark row per hash would shuffle several times the size of the corpus. Instead, tasks combine their hashes
map-side and send one compressed array (a block) to each shard, which is a range of the hash space. The shard count
grows with the input so that every shard fits in memory, and a hot hash reaches its shard only a few times per task.

With very many shards those blocks would be tiny. Tasks then write one block per range of shards, and intermediate
shuffle stages split the ranges further, so a sender's fan-out never exceeds ``MAX_PARCELS``.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from firmario.llm.arrays import (
    ranges,
    release_memory,
    iter_with_memory_release,
    find_runs,
)
from firmario.operators.joins import skew_join
from firmario.workspace import materialize, materialize_with_shuffle_cleanup

ENTRIES_PER_SHARD = 500_000
MAX_PARCELS = 1024
# Lower bound on bytes per word in most languages; used only to estimate the shard count.
BYTES_PER_WORD = 6
HASH_COUNT_DTYPE = np.dtype([("hash", "u8"), ("count", "i8")])
_BYTES_PER_FLUSH = 8 << 20
_WITNESSES = 4
_ENTRIES_PER_ROW = 256
_SHUFFLE_BLOCK_SCHEMA = "shard INT, data BINARY"
# Parquet writes hashes, ids and positions faster with delta encoding than with dictionary encoding.
NUMERIC_PARQUET_OPTIONS = {
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "false",
}

# Converts a task's record batches into moderately sized arrays.
Producer = Callable[[Iterator[pa.RecordBatch]], Iterable[np.ndarray]]
# Combines the entries for a range of shards and returns them with their shard ids, sorted by shard.
_Router = Callable[[np.ndarray, range], tuple[np.ndarray, np.ndarray]]


def estimate_shard_count(n_entries: float) -> int:
    """Return the number of shards needed for an estimated number of hashes."""
    return int(n_entries // ENTRIES_PER_SHARD) + 1


def assign_shards(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    """Range-partition hashes by their upper 32 bits, so sorted hashes get sorted shard ids."""
    return (((hashes >> 32) * np.uint64(n_shards)) >> 32).astype(np.int32)


def shard_spans(shards: np.ndarray) -> list[tuple[int, slice]]:
    """Return each distinct shard id in a sorted array with the slice it occupies."""
    return [
        (int(shards[start]), slice(start, start + length))
        for start, length in zip(*find_runs(shards), strict=True)
    ]


def records(dtype: np.dtype, **fields: np.ndarray | int) -> np.ndarray:
    """Build a structured array from the given fields, taking its length from the ``hash`` field."""
    result = np.empty(len(fields["hash"]), dtype)
    for name, values in fields.items():
        result[name] = values
    return result


def compress_array(values: np.ndarray) -> bytes:
    """Compress an array with zstd after a byte shuffle (all first bytes, then all second bytes, and so on)."""
    planes = (
        np.ascontiguousarray(values)
        .view(np.uint8)
        .reshape(-1, values.dtype.itemsize)
        .T.ravel()
    )
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def decompress_array(data: bytes, dtype: np.dtype) -> np.ndarray:
    """Restore an array compressed by ``compress_array``."""
    planes = np.frombuffer(
        pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd"), np.uint8
    )
    return planes.reshape(np.dtype(dtype).itemsize, -1).T.copy().view(dtype).ravel()


def _concat_arrays(arrays: Sequence[np.ndarray]) -> np.ndarray:
    """Concatenate arrays of the same dtype as raw bytes; NumPy would otherwise copy records field by field."""
    return np.concatenate(
        [np.ascontiguousarray(array).view(np.uint8) for array in arrays]
    ).view(arrays[0].dtype)


def _buffer_arrays(arrays: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    pending, pending_bytes = [], 0
    for array in arrays:
        pending.append(array)
        pending_bytes += array.nbytes
        if pending_bytes >= _BYTES_PER_FLUSH:
            combined = _concat_arrays(pending)
            pending = []
            pending_bytes = 0
            yield combined
    if pending_bytes:
        yield _concat_arrays(pending)


def _read_shuffle_blocks(blocks: pa.Table, dtype: np.dtype) -> np.ndarray:
    """Decompress and concatenate shuffle blocks in a deterministic order, regardless of arrival order."""
    release_memory()
    return _concat_arrays(
        [decompress_array(data, dtype) for data in sorted(blocks["data"].to_pylist())]
    )


def _shuffle(
    rows: DataFrame,
    extract_entries: Producer,
    route: _Router,
    dtype: np.dtype,
    n_shards: int,
) -> GroupedData:
    """Shuffle entries to their shards and return the blocks grouped by shard."""

    def build_blocks(
        entries: np.ndarray, shard_range: range, width: int
    ) -> pa.RecordBatch:
        """Build one block per range of ``width`` shards. Any shard in the range can relay it, so a checksum picks one."""
        entries, shards = route(entries, shard_range)
        target_shards, blocks = [], []
        for first_shard, span in shard_spans(shards // width * width):
            blocks.append(compress_array(entries[span]))
            target_shards.append(
                first_shard
                + zlib.crc32(blocks[-1]) % min(width, n_shards - first_shard)
            )
        return pa.record_batch(
            {
                "shard": pa.array(target_shards, pa.int32()),
                "data": pa.array(blocks, pa.binary()),
            }
        )

    def map_partition(
        width: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        return (
            build_blocks(entries, range(n_shards), width)
            for entries in iter_with_memory_release(extract_entries(batches))
        )

    def add_relay_stage(blocks: DataFrame, width: int) -> DataFrame:
        def relay(received: pa.Table) -> pa.Table:
            first_shard = received["shard"][0].as_py() // width * width
            shard_range = range(first_shard, min(first_shard + width, n_shards))
            return pa.table(
                build_blocks(
                    _read_shuffle_blocks(received, dtype),
                    shard_range,
                    width // MAX_PARCELS,
                )
            )

        return blocks.groupBy("shard").applyInArrow(relay, _SHUFFLE_BLOCK_SCHEMA)

    widths = [1]
    while widths[-1] * MAX_PARCELS < n_shards:
        widths.append(widths[-1] * MAX_PARCELS)
    # An entry's destination depends on its neighbours, so a retried task must see its rows in the same order.
    map_output = rows.sortWithinPartitions(*rows.columns).mapInArrow(
        partial(map_partition, widths[-1]), _SHUFFLE_BLOCK_SCHEMA
    )
    return reduce(add_relay_stage, reversed(widths[1:]), map_output).groupBy("shard")


def _sum_counts_by_hash(entries: np.ndarray) -> np.ndarray:
    entries = entries.take(np.argsort(entries["hash"], kind="stable"))
    starts, _ = find_runs(entries["hash"])
    return records(
        HASH_COUNT_DTYPE,
        hash=entries["hash"][starts],
        count=np.add.reduceat(entries["count"], starts),
    )


def count_hashes(
    rows: DataFrame,
    extract_hashes: Producer,
    n_shards: int,
    serialize: Callable[[np.ndarray, np.ndarray], bytes],
) -> DataFrame:
    """Count hashes exactly and materialize one ``(shard, data, n_distinct, total)`` row per non-empty shard.

    ``data`` is the result of calling ``serialize`` on the shard's sorted distinct hashes and their counts.
    """

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for hashes in _buffer_arrays(extract_hashes(batches)):
            hashes.sort()
            starts, counts = find_runs(hashes)
            yield records(HASH_COUNT_DTYPE, hash=hashes[starts], count=counts)

    def route(entries: np.ndarray, shard_range: range) -> tuple[np.ndarray, np.ndarray]:
        entries = _sum_counts_by_hash(entries)
        return entries, assign_shards(entries["hash"], n_shards)

    def aggregate_shard(blocks: pa.Table) -> pa.Table:
        entries = _sum_counts_by_hash(_read_shuffle_blocks(blocks, HASH_COUNT_DTYPE))
        summary = {"n_distinct": [len(entries)], "total": [entries["count"].sum()]}
        return pa.table(
            {
                "shard": blocks["shard"][:1],
                "data": [serialize(entries["hash"], entries["count"])],
                **summary,
            }
        )

    shards = _shuffle(rows, pre_aggregate, route, HASH_COUNT_DTYPE, n_shards)
    aggregated = shards.applyInArrow(
        aggregate_shard, f"{_SHUFFLE_BLOCK_SCHEMA}, n_distinct BIGINT, total BIGINT"
    )
    return materialize_with_shuffle_cleanup(aggregated)


def _sort_selected_entries(
    entries: np.ndarray, mask: np.ndarray, then_by: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and hashes of the entries selected by ``mask``, sorted by hash and then ``then_by``.

    The expensive multi-key sort runs only on entries that share a hash prefix.
    """
    # Packing the index into the low bits of each hash lets a plain sort give the order, much faster than argsort.
    n_bits = len(entries).bit_length()
    hashes = entries["hash"].copy()
    selected = np.flatnonzero(mask)
    sorted_keys = np.sort(
        hashes[selected] >> n_bits << n_bits | selected.view(np.uint64)
    )
    order = (sorted_keys & (1 << n_bits) - 1).view(np.int64)
    ties_with_next = (sorted_keys[1:] ^ sorted_keys[:-1]) < 1 << n_bits
    tie_indices = np.flatnonzero(
        np.append(ties_with_next, False) | np.append(False, ties_with_next)
    )
    tied = entries.take(order[tie_indices])
    order[tie_indices] = order[tie_indices][
        np.lexsort([tied[name].copy() for name in [*reversed(then_by), "hash"]])
    ]
    return order, hashes[order]


def _row_starts(
    group_starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split groups of entries into rows of bounded length, returning each row's start offset and group index."""
    n_rows = -(-lengths // _ENTRIES_PER_ROW)
    group = np.repeat(np.arange(len(group_starts)), n_rows)
    return (
        group_starts[group] + _ENTRIES_PER_ROW * ranges(np.zeros_like(n_rows), n_rows),
        group,
    )


def find_repeated_entries(
    rows: DataFrame,
    extract_entries: Producer,
    dtype: np.dtype,
    n_shards: int,
    order_by: Sequence[str] = (),
    wanted_by: str | None = None,
) -> DataFrame:
    """Return one row for each entry whose hash occurs more than once.

    Entries are records with a ``hash`` followed by signed integer fields. The output has those fields, ``n`` (the
    number of entries with that hash) and ``first_<field>`` for each ``order_by`` field, taken from the first entry in
    that order. A hash may be omitted if the ``wanted_by`` field is 0 in all of its entries after the first.

    To avoid skew, a task that sees a hash many times sends only a few representatives to the hash's shard, since it
    is already known to be a duplicate. The remaining (overflow) entries are spread evenly across shards and get their
    aggregates through a join, batched many entries to a row.
    """
    weighted_dtype = np.dtype([*dtype.descr, ("weight", "i8")])
    agg_fields = {"n": pa.int64()} | {
        f"first_{name}": pa.from_numpy_dtype(dtype[name]) for name in order_by
    }
    entry_type = pa.struct(
        {name: pa.from_numpy_dtype(dtype[name]) for name in dtype.names[1:]}
    )
    schema = pa.schema(
        {
            "hash": pa.int64(),
            "entries": pa.list_(entry_type),
            **agg_fields,
            "leads": pa.bool_(),
        }
    )

    def add_unit_weights(entries: np.ndarray) -> np.ndarray:
        result = np.empty(
            len(entries), [("entry", f"V{dtype.itemsize}"), ("weight", "i8")]
        )
        result["entry"], result["weight"] = entries.view(result.dtype["entry"]), 1
        return result.view(weighted_dtype)

    def extract_weighted_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[np.ndarray]:
        return map(add_unit_weights, _buffer_arrays(extract_entries(batches)))

    def route(entries: np.ndarray, shard_range: range) -> tuple[np.ndarray, np.ndarray]:
        """Assign entries to shards, moving the weight of overflow entries to their hash's first representative."""
        input_weights = entries["weight"].copy()
        weighted_indices, hashes = _sort_selected_entries(
            entries, input_weights > 0, order_by
        )
        starts, lengths = find_runs(hashes)
        weights = np.zeros_like(input_weights)
        shards = np.zeros(len(entries), np.int32)
        weights[: len(weighted_indices)], shards[: len(weighted_indices)] = (
            input_weights[weighted_indices],
            assign_shards(hashes, n_shards),
        )
        starts = starts[lengths > 1]
        lengths = lengths[lengths > 1]
        duplicate_indices = ranges(starts, lengths)
        group_starts = np.cumsum(lengths) - lengths
        group_weights = np.add.reduceat(weights[duplicate_indices], group_starts)
        weights[duplicate_indices] = (
            duplicate_indices - starts.repeat(lengths) < _WITNESSES
        )
        weights[starts] += group_weights - np.minimum(lengths, _WITNESSES)
        overflow = np.flatnonzero(weights == 0)
        shards[overflow] = shard_range.start + np.arange(len(overflow)) * len(
            shard_range
        ) // max(1, len(overflow))
        order = np.argsort(shards, kind="stable")
        entries = entries.take(
            np.concatenate([weighted_indices, np.flatnonzero(input_weights == 0)])[
                order
            ]
        )
        entries["weight"] = weights[order]
        return entries, shards[order]

    def pack_rows(entries: np.ndarray, starts: np.ndarray) -> dict[str, pa.Array]:
        """Build one row per start offset, holding the entries up to the next offset."""
        structs = pa.StructArray.from_arrays(
            [entries[name].copy() for name in entry_type.names], entry_type.names
        )
        lists = pa.ListArray.from_arrays(np.append(starts, len(entries)), structs)
        return {
            "hash": pa.array(entries["hash"][starts].view(np.int64)),
            "entries": lists,
        }

    def find_shard_duplicates(blocks: pa.Table) -> pa.Table:
        received = _read_shuffle_blocks(blocks, weighted_dtype)
        weights = received["weight"].copy()
        order, hashes = _sort_selected_entries(received, weights > 0, order_by)
        group_starts, lengths = find_runs(hashes)
        n = np.diff(np.cumsum(weights[order])[group_starts + lengths - 1], prepend=0)
        keep_mask = n > 1
        if wanted_by:
            # Overflow entries cannot be checked here and may have a non-zero ``wanted_by``, so keep their hashes.
            n_flagged = np.cumsum((received[wanted_by] != 0)[order])
            keep_mask &= (
                n_flagged[group_starts + lengths - 1] > n_flagged[group_starts]
            ) | (n > lengths)
        n, lengths = n[keep_mask], lengths[keep_mask]
        entries, group_starts = (
            received.take(order[ranges(group_starts[keep_mask], lengths)]),
            np.cumsum(lengths) - lengths,
        )
        row_starts, group = _row_starts(group_starts, lengths)
        columns = pack_rows(entries, row_starts) | {
            f"first_{name}": entries[name][group_starts[group]] for name in order_by
        }
        columns |= {
            "n": n[group],
            "leads": (row_starts == group_starts[group]) & (n > lengths)[group],
        }
        order, hashes = _sort_selected_entries(received, weights == 0, ())
        overflow = pa.table(
            pack_rows(received.take(order), _row_starts(*find_runs(hashes))[0])
        )
        return pa.concat_tables(
            [pa.table(columns, schema), overflow], promote_options="default"
        ).combine_chunks()

    shards = _shuffle(rows, extract_weighted_entries, route, weighted_dtype, n_shards)
    duplicates = materialize(
        shards.applyInArrow(find_shard_duplicates, from_arrow_schema(schema)),
        **NUMERIC_PARQUET_OPTIONS,
    )
    aggregates = duplicates.filter("leads").select("hash", *agg_fields)
    overflow = skew_join(
        duplicates.filter(F.col("n").isNull()).select("hash", "entries"),
        aggregates,
        ["hash"],
    )
    combined = (
        duplicates.filter(F.col("n").isNotNull()).drop("leads").unionByName(overflow)
    )
    return combined.select("hash", F.inline("entries"), *agg_fields)
