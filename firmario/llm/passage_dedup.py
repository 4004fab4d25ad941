"""Remove passages that are exact or near duplicates of text in a document with a smaller id.

A span is any ``min_words`` consecutive words. For each hash function, a Cartesian tree over a document's shingles
groups all spans with the same min-hash into one compact window. The job then runs in five steps:

1. Join each window with a repeated min-hash to the first window with that hash, avoiding an all-pairs join.
2. Run an interval join over each document's windows to find candidate spans that collide under enough hashes.
3. Verify the candidates against the source text that their windows point to.
4. Group unmatched spans that collide under every hash by exact content, so no exact duplicate is missed. Such a
   span may still have a duplicate elsewhere if each first window belongs to only a fragment of it.
5. Search for near duplicates masked by the first windows of older variants. If a candidate span has unresolved
   words, compare its windows, in tiles, with all distinct variants that share their min-hashes. Shingle
   frequencies are computed first, so only variants that share a rare shingle near such a word are shuffled.

Long texts are split into pages, so row and group sizes do not grow with text length or duplicate count.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmario.llm.arrays import (
    mix64,
    permutation_multipliers,
    ranges,
    iter_with_memory_release,
    find_runs,
    settle_worker,
    shingle_hashes,
    split_words,
    iter_text_blocks,
    utf8_bytes,
    find_word_offsets,
)
from firmario.llm.compact_windows import (
    compact_windows,
    interval_coverage,
    is_covered,
    moving_sums,
    shared_per_stretch,
    merge_intervals,
)
from firmario.llm.corpus import (
    NULL_ID_SENTINEL,
    filter_by_keys,
    prepare_for_python,
    row_key,
    text_or_empty,
)
from firmario.llm.shards import (
    BYTES_PER_WORD,
    NUMERIC_PARQUET_OPTIONS,
    estimate_shard_count,
    records,
    find_repeated_entries,
)
from firmario.llm.tiles import assign_tiles
from firmario.operators.frames import union_all
from firmario.operators.joins import skew_join
from firmario.sizing import is_small_input, task_count
from firmario.workspace import freeing_shuffles, materialize, materialize_result

# A window covers ``n_starts`` spans, the first of which starts ``before`` positions before its centre.
_POSITION_FIELDS = [
    ("centre", "i4"),
    ("before", "i2"),
    ("n_starts", "i4"),
    ("is_periodic", "i1"),
]
_WINDOW = np.dtype([("hash", "u8"), ("id", "i8"), ("variant", "i8"), *_POSITION_FIELDS])
_SHINGLE = np.dtype(
    [
        ("hash", "u8"),
        ("id", "i8"),
        ("variant", "i8"),
        ("page", "i4"),
        ("place", "i4"),
        ("asks", "i1"),
    ]
)
_DOCUMENT_KEYS = ["id", "variant"]
_PAGE_KEYS = [*_DOCUMENT_KEYS, "page"]
_SOURCE_PAGE_KEYS = ["first_id", "first_variant", "first_page"]
_PAGES_PER_BATCH = 512
_SOURCES_PER_BATCH = 512
_EXCERPTS_PER_BATCH = 512
_WINDOWS_PER_BATCH = 1 << 15
_WORDS_PER_BATCH = 1 << 16
_TEXT_BYTES_PER_BATCH = 1 << 19
# Number of candidate sources an excerpt is compared with first. The rest are tried only if words remain unresolved.
_FIRST_SOURCES = 32
_SPANS_PER_BATCH = 1 << 14
# Excerpts overlap and can be larger in total than their texts, so groups are searched in this many sequential chunks.
_N_CHUNKS = 3
_TILE_BLOCK_BYTES = 1 << 20
# Anchor positions are rounded down to a multiple of this, so a frequent line produces few anchors.
_ANCHOR_WORDS = 16
_PASSAGE_COLUMNS = [*_DOCUMENT_KEYS, "start", "end", "source"]


@dataclass(frozen=True)
class PassageDedupConfig:
    """Deduplication settings. Spans are duplicates if their shingles' Jaccard similarity is at least ``similarity``.

    A span is a candidate if it collides under at least ``min_votes`` of the ``n_hashes`` hash functions.
    ``page_words`` only controls the size of a unit of work.
    """

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    n_hashes: int = 8
    min_votes: int = 4
    page_words: int = 1024

    @property
    def span(self) -> int:
        """The number of shingles in a span."""
        return self.min_words - self.shingle_words + 1

    @property
    def min_shared(self) -> int:
        """The minimum number of shingles that two similar spans share."""
        return math.ceil(2 * self.span * self.similarity / (1 + self.similarity))

    @property
    def slack(self) -> int:
        """The maximum number of a span's shingles that can be missing from a similar span."""
        return self.span - self.min_shared

    @property
    def context(self) -> int:
        """Context words per side, so a run of similar spans is either fully visible or long enough to qualify."""
        return 2 * self.slack

    @property
    def reach(self) -> int:
        """The number of shingles on each side of any word in a passage that must include a shared shingle."""
        return max(self.slack + 1, self.shingle_words)


def _bigint_schema(*names: str) -> str:
    return ", ".join(f"{name} BIGINT" for name in names)


def _group_starts(rows: pa.RecordBatch, keys: list[str]) -> np.ndarray:
    """Return the start index of each run of rows with equal keys."""
    return np.unique(
        np.concatenate([find_runs(rows[name].to_numpy())[0] for name in keys])
    )


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch], keys: list[str], n_rows: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch key-sorted rows without splitting groups. Each batch has at most ``n_rows`` rows plus one group."""
    remainder = []
    for batch in filter(len, batches):
        (rows,) = (
            pa.Table.from_batches([*remainder, batch]).combine_chunks().to_batches()
        )
        group_starts = _group_starts(rows, keys)
        splits = group_starts[find_runs(group_starts // n_rows)[0]].tolist()
        yield from (rows[start:stop] for start, stop in pairwise(splits))
        remainder = [rows[splits[-1] :]]
    yield from remainder


def _is_self_overlapping(words: np.ndarray, width: int) -> np.ndarray:
    """Flag shingles with a suffix equal to their prefix, meaning that two occurrences can overlap."""
    n_shingles = max(0, len(words) - width + 1)
    overlaps = np.zeros(n_shingles, bool)
    for period in range(1, width):
        is_repeat = words[period:] == words[:-period]
        overlaps |= reduce(
            np.logical_and,
            (is_repeat[pos : pos + n_shingles] for pos in range(width - period)),
        )
    return overlaps


def _emit_windows(
    rule: PassageDedupConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    """Yield the compact windows for each hash function.

    Periodic text would produce one window per repetition, so these are merged. A merged window no longer determines
    how two such texts align, so the window of any mergeable shingle always votes: an empty placeholder copy
    ensures that its hash counts as repeated.
    """
    settle_worker()
    for block in iter_text_blocks(batches, 1 << 20):
        words = split_words(block["text"])
        shingles = shingle_hashes(words.hashes, rule.shingle_words)
        is_periodic = _is_self_overlapping(words.hashes, rule.shingle_words)
        starts = words.bounds[:-1]
        stops = words.bounds[1:] - rule.shingle_words + 1
        for multiplier in permutation_multipliers(rule.n_hashes):
            left, centre, right = compact_windows(
                shingles * multiplier, starts, stops, rule.span
            )
            hashes = mix64(shingles[centre] * multiplier)
            gaps = centre - np.roll(centre, 1)
            continues_run = (
                (hashes == np.roll(hashes, 1))
                & (gaps > 0)
                & (gaps < rule.shingle_words)
            )
            run_starts, n_merged = find_runs(np.cumsum(~continues_run))
            first = np.maximum(left, centre - rule.span + 1)[run_starts]
            last = np.minimum(centre, right - rule.span)[run_starts + n_merged - 1]
            centre = centre[run_starts]
            doc_idx = np.searchsorted(words.bounds, centre, "right") - 1
            doc_keys = {
                name: block[name].to_numpy()[doc_idx] for name in _DOCUMENT_KEYS
            }
            position = {
                "centre": centre - starts[doc_idx],
                "before": centre - first,
                "n_starts": last - first + 1,
            }
            windows = records(
                _WINDOW,
                hash=hashes[run_starts],
                **doc_keys,
                **position,
                is_periodic=is_periodic[centre],
            )
            placeholders = windows.compress(is_periodic[centre])
            placeholders["n_starts"] = 0
            yield from (windows, placeholders)


def _find_repeated_windows(
    texts: DataFrame, n_bytes: int, rule: PassageDedupConfig
) -> DataFrame:
    """Return windows with a repeated min-hash, one row per ``page``, with ``start`` and ``stop`` clipped to it."""
    n_shards = estimate_shard_count(
        n_bytes / BYTES_PER_WORD * rule.n_hashes * 2 / rule.span
    )
    repeated = find_repeated_entries(
        prepare_for_python(texts),
        partial(_emit_windows, rule),
        _WINDOW,
        n_shards,
        [*_DOCUMENT_KEYS, "centre"],
    )
    start = F.col("centre") - F.col("before")
    stop = start + F.col("n_starts")
    page_start = F.col("page") * rule.page_words
    pages = F.sequence(
        F.floor(start / rule.page_words), F.floor((stop - 1) / rule.page_words)
    )
    clipped = {
        "start": F.greatest(start, page_start),
        "stop": F.least(stop, page_start + rule.page_words),
    }
    return (
        repeated.filter(F.col("n_starts") > 0)
        .withColumn("page", F.explode(pages))
        .withColumns(clipped)
    )


def _first_seen_in_other_document() -> Column:
    return (F.col("id") != F.col("first_id")) | (
        F.col("variant") != F.col("first_variant")
    )


def _page_key() -> Column:
    """Hash a page's three key columns into one surrogate key, which Spark sorts much faster."""
    return F.xxhash64(*_PAGE_KEYS).alias("page_key")


def _collect_by_page(
    rows: DataFrame, element: Column, name: str, *extra_aggs: Column
) -> DataFrame:
    """Collect ``element`` into a list for each ``page_key``."""
    pages = rows.repartition("page_key").groupBy("page_key")
    return pages.agg(F.collect_list(element).alias(name), *extra_aggs).hint("merge")


def _find_collisions(repeated: DataFrame) -> DataFrame:
    """Return colliding windows, partitioned by page, with their source document, shift and range of span starts."""
    shift = (F.col("centre") - F.col("first_centre")).cast("long")
    voting = repeated.filter(
        (F.col("is_periodic") == 1) | _first_seen_in_other_document() | (shift != 0)
    )
    collisions = voting.select(
        *_PAGE_KEYS, "first_id", "first_variant", shift.alias("shift"), "start", "stop"
    )
    return collisions.repartition(*_PAGE_KEYS).sortWithinPartitions(_page_key())


def _align(rule: PassageDedupConfig, windows: pa.RecordBatch) -> pa.Table:
    """Join each page's intervals across hashes, and merge those with enough votes into one row per alignment."""
    group_starts = _group_starts(windows, _PAGE_KEYS)
    pages = windows.take(group_starts)
    page_idx = np.repeat(
        np.arange(len(group_starts)), np.diff(group_starts, append=len(windows))
    )
    target_id, target_variant, page, source_id, source_variant, shift, start, stop = (
        map(np.asarray, windows.columns)
    )
    # Vote counts change only at interval endpoints, so count once per segment between consecutive endpoints.
    block_offset = (page_idx - page) * rule.page_words
    n_starts = len(pages) * rule.page_words
    edges, edge_idx = np.unique(
        np.concatenate([start + block_offset, stop + block_offset, [0, n_starts]]),
        return_inverse=True,
    )
    start_idx, stop_idx = edge_idx[:-2].reshape(2, -1)
    votes = interval_coverage(start_idx, stop_idx, len(edges) - 1)
    candidate_cumsum = np.concatenate([[0], np.cumsum(votes >= rule.min_votes)])
    is_candidate = candidate_cumsum[stop_idx] > candidate_cumsum[start_idx]

    # A collision within the same document counts as a vote but needs no verification.
    is_cross_doc = (source_id != target_id) | (source_variant != target_variant)
    shift = shift * is_cross_doc
    start = np.maximum(start, shift)
    source = {
        "first_id": source_id,
        "first_variant": source_variant,
        "first_page": (start - shift) // rule.page_words,
    }
    intervals = pa.table(
        {
            "owner": page_idx,
            **source,
            "shift": shift,
            "start": start,
            "stop": stop * is_cross_doc,
        }
    )
    grouped = intervals.filter(is_candidate).group_by(
        ["owner", *_SOURCE_PAGE_KEYS, "shift"], use_threads=False
    )
    merged = grouped.aggregate([("start", "min"), ("stop", "max")]).rename_columns(
        intervals.column_names
    )
    masks = [
        mask.repeat(np.diff(edges))
        for mask in (votes >= rule.min_votes, votes == rule.n_hashes)
    ]
    vote_bitmaps = pa.array(
        map(
            bytes,
            np.packbits(
                np.hstack([mask.reshape(len(pages), -1) for mask in masks]), axis=1
            ),
        )
    )
    target = (
        pa.table(pages.select(_PAGE_KEYS))
        .append_column("voted", vote_bitmaps)
        .take(merged["owner"])
    )
    return pa.table(
        target.columns + merged.columns[1:],
        target.column_names + merged.column_names[1:],
    )


def _compute_alignments(collisions: DataFrame, rule: PassageDedupConfig) -> DataFrame:
    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for windows in _rebatch_by_group(batches, _PAGE_KEYS, _WINDOWS_PER_BATCH):
            for start, stop in pairwise(
                [*_group_starts(windows, _PAGE_KEYS)[::_PAGES_PER_BATCH], len(windows)]
            ):
                yield from _align(rule, windows[start:stop]).to_batches()

    schema = f"{_bigint_schema(*_PAGE_KEYS)}, voted BINARY, {_bigint_schema(*_SOURCE_PAGE_KEYS, 'shift', 'start', 'stop')}"
    return materialize(collisions.mapInArrow(align_partition, schema))


def _paginate(
    rule: PassageDedupConfig, batches: Iterator[pa.RecordBatch], context: int = 0
) -> Iterator[pa.RecordBatch]:
    """Split texts into pages of 32-bit word hashes, overlapping enough to contain any window that starts on a page.

    Each page includes ``context`` extra words on both sides, clipped to the bounds of the text.
    """
    for block in iter_text_blocks(batches, _TEXT_BYTES_PER_BATCH):
        words = split_words(block["text"])
        hashes, n_pages = words.hashes.astype(np.uint32), -(
            -np.diff(words.bounds) // rule.page_words
        )
        doc_idx, page = np.repeat(np.arange(len(block)), n_pages), ranges(
            np.zeros_like(n_pages), n_pages
        )
        starts = words.bounds[doc_idx] + page * rule.page_words
        stops = np.minimum(
            starts + rule.page_words + rule.span + rule.min_words + context,
            words.bounds[doc_idx + 1],
        )
        starts = np.maximum(starts - context, words.bounds[doc_idx])
        content = pa.array(
            [hashes[start:stop].tobytes() for start, stop in zip(starts, stops)],
            pa.binary(),
        )
        yield pa.record_batch(
            {name: block[name].take(doc_idx) for name in _DOCUMENT_KEYS}
            | {"page": page, "words": content}
        )


def _with_words(
    alignments: DataFrame, texts: DataFrame, rule: PassageDedupConfig
) -> DataFrame:
    """Return one row per candidate page with its ``words``, ``voted`` bitmap and aligned source ``excerpts``."""
    required_keys = materialize(
        alignments.select(*_PAGE_KEYS)
        .union(alignments.select(*_SOURCE_PAGE_KEYS))
        .distinct()
    )
    required_texts = filter_by_keys(texts, required_keys.select(*_DOCUMENT_KEYS))
    pages = required_texts.mapInArrow(
        partial(_paginate, rule), f"{_bigint_schema(*_PAGE_KEYS)}, words BINARY"
    )
    pages = materialize(filter_by_keys(pages, required_keys))
    sources = filter_by_keys(
        pages.toDF(*_SOURCE_PAGE_KEYS, "words"), alignments.select(*_SOURCE_PAGE_KEYS)
    )
    start, stop = F.col("start"), F.col("stop")
    offset = start - F.col("shift") - F.col("first_page") * rule.page_words
    words = F.substring(
        "words",
        (4 * offset + 1).cast("int"),
        (4 * (stop - start + rule.min_words - 1)).cast("int"),
    )
    # A merged window may extend past the last page of its source.
    excerpt = F.when(
        (start < stop) & F.isnotnull("words"),
        F.struct("first_id", "start", words.alias("words")),
    )
    excerpts = skew_join(alignments, sources, _SOURCE_PAGE_KEYS, "left")
    excerpts = excerpts.select(*_PAGE_KEYS, "voted", excerpt.alias("excerpt"))
    aggs = F.first("voted").alias("voted"), F.collect_list("excerpt").alias("excerpts")
    candidates = filter_by_keys(pages, alignments.select(*_PAGE_KEYS))
    return (
        excerpts.repartition(*_PAGE_KEYS)
        .groupBy(*_PAGE_KEYS)
        .agg(*aggs)
        .join(candidates, _PAGE_KEYS)
    )


def _unpack_binary(values: pa.Array, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Unpack binary values into a flat array and each value's start offset, followed by the final end offset."""
    values = values.fill_null(b"").cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    elements = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return elements, (offsets - offsets[0]) // elements.itemsize


def _pack_binary(
    elements: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> pa.Array:
    """Pack each slice ``elements[start:stop]`` into one binary value."""
    offsets = np.append(0, np.cumsum(stops - starts) * elements.itemsize)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(elements[ranges(starts, stops - starts)]),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(starts), buffers).cast(
        pa.binary()
    )


def _chunk_slices(lengths: np.ndarray) -> Iterator[slice]:
    """Return slices that split sequences into chunks of at most ``_WORDS_PER_BATCH`` elements plus one sequence."""
    starts, counts = find_runs((np.cumsum(lengths) - lengths) // _WORDS_PER_BATCH)
    return map(slice, starts, starts + counts)


def _compare_sequences(
    rule: PassageDedupConfig,
    shingles: np.ndarray,
    target: np.ndarray,
    source: np.ndarray,
    lengths: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Compare pairs of shingle sequences starting at the offsets ``target`` and ``source``, in batches.

    Yields the starts of spans that share all their shingles, and ``(pair, start, end)`` rows. Each row is the word
    range from the first to the last shared shingle in a run of similar spans, if it meets the minimum length.
    """
    pairs = np.flatnonzero(lengths >= rule.span)
    for chunk in map(pairs.__getitem__, _chunk_slices(lengths[pairs])):
        pair, positions = np.repeat(chunk, lengths[chunk]), ranges(
            target[chunk], lengths[chunk]
        )
        # Salt each shingle with its pair index to prevent matches across pairs.
        aligned = (
            shingles[side] + pair.view(np.uint64)
            for side in (positions, ranges(source[chunk], lengths[chunk]))
        )
        n_shared, matched = shared_per_stretch(*aligned, rule.span)
        n_shared *= pair[: len(n_shared)] == pair[rule.span - 1 :]
        run_starts, n_starts = find_runs(
            np.where(n_shared >= rule.min_shared, pair[: len(n_shared)], -1)
        )
        is_similar = n_shared[run_starts] >= rule.min_shared
        first = matched[matched.searchsorted(run_starts[is_similar])]
        last = matched[
            matched.searchsorted((run_starts + n_starts)[is_similar] + rule.span - 1)
            - 1
        ]
        matches = np.column_stack(
            [pair[first], positions[first], positions[last] + rule.shingle_words]
        )
        yield positions[: len(n_shared)][n_shared == rule.span], matches[
            last - first + 1 >= rule.span
        ]


def _verify_pages(
    rule: PassageDedupConfig, pages: pa.RecordBatch
) -> Iterator[tuple[np.ndarray, dict]]:
    """Yield page row indices and columns for verified passages (``source``) and unmatched spans (``content``).

    A page with unresolved words in candidate spans gets an extra row with a ``doubtful`` mask, one byte per word.
    """
    excerpts = pages["excerpts"].flatten()
    page = pages["page"].to_numpy()
    words, bounds = _unpack_binary(pages["words"], np.uint32)
    source_words, source_bounds = _unpack_binary(excerpts.field("words"), np.uint32)
    shingles = shingle_hashes(np.concatenate([words, source_words]), rule.shingle_words)
    doc_offset = page * rule.page_words - bounds[:-1]
    vote_masks = _unpack_binary(pages["voted"], np.uint8)[0].reshape(len(pages), -1)
    vote_masks = np.hsplit(
        np.unpackbits(vote_masks, axis=1, count=2 * rule.page_words).view(bool), 2
    )
    candidate_starts, unanimous_starts = (
        bounds[row] + start for row, start in map(np.nonzero, vote_masks)
    )
    is_unresolved = is_covered(candidate_starts, rule.min_words, len(words))
    is_full_match = np.zeros(len(words), bool)

    page_idx = np.repeat(
        np.arange(len(pages)), pages["excerpts"].value_lengths().to_numpy()
    )
    target_starts = excerpts.field("start").to_numpy() - doc_offset[page_idx]
    lengths = (
        np.minimum(np.diff(source_bounds), bounds[page_idx + 1] - target_starts)
        - rule.shingle_words
        + 1
    )
    for full_match_starts, matches in _compare_sequences(
        rule, shingles, target_starts, len(words) + source_bounds[:-1], lengths
    ):
        is_full_match[full_match_starts] = True
        for _, start, end in matches.tolist():
            is_unresolved[start:end] = False
        row, source = page_idx[matches[:, 0]], excerpts.field("first_id").take(
            matches[:, 0]
        )
        yield row, {
            "start": matches[:, 1] + doc_offset[row],
            "end": matches[:, 2] + doc_offset[row],
            "source": source,
        }

    row = np.flatnonzero(np.logical_or.reduceat(is_unresolved, bounds[:-1]))
    yield row, {
        "page": page[row],
        "doubtful": _pack_binary(is_unresolved, bounds[row], bounds[row + 1]),
    }
    if len(starts := unanimous_starts[~is_full_match[unanimous_starts]]):
        content_hashes = (
            sliding_window_view(words, rule.min_words)[starts]
            @ permutation_multipliers(rule.min_words)
        ).view(np.int64)
        row = bounds.searchsorted(starts, "right") - 1
        # Collapse adjacent spans with the same content (e.g. one repeated word) into a single row.
        run_starts, n_starts = find_runs(
            content_hashes + starts - np.arange(len(starts)) + row
        )
        start = starts[run_starts] + doc_offset[row[run_starts]]
        yield row[run_starts], {
            "start": start,
            "end": start + n_starts - 1 + rule.min_words,
            "content": content_hashes[run_starts],
        }


def _verify(
    rule: PassageDedupConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        dict.fromkeys([*_PASSAGE_COLUMNS, "content", "page"], pa.int64())
        | {"doubtful": pa.binary()}
    )
    for batch in batches:
        for chunk in _chunk_slices(pc.binary_length(batch["words"]).to_numpy() // 4):
            for rows, columns in _verify_pages(rule, batch[chunk]):
                nulls = {
                    field.name: pa.nulls(len(rows), field.type) for field in schema
                }
                doc_keys = {
                    name: batch[name][chunk].take(rows) for name in _DOCUMENT_KEYS
                }
                yield pa.record_batch(nulls | doc_keys | columns, schema)


def _pages_to_search(
    repeated: DataFrame,
    unresolved: DataFrame,
    texts: DataFrame,
    rule: PassageDedupConfig,
) -> DataFrame:
    """Return pages whose ``windows`` share a min-hash with a window containing unresolved words.

    ``words`` starts at offset ``first`` in the text. Window positions and the ``doubtful`` mask are relative to it.
    """
    # Skip buckets of two: the first window is the only earlier one.
    large_buckets = repeated.filter(F.col("n") > 2).select("*", _page_key())
    unresolved = unresolved.select(_page_key(), "doubtful").hint("merge")
    page_start = F.col("page") * rule.page_words
    later_windows = large_buckets.filter(_first_seen_in_other_document()).select(
        "page_key", "hash", "page", "start", "stop"
    )
    query_windows = later_windows.join(unresolved, "page_key").filter(
        F.contains(
            _unresolved_word_flags(rule, F.col("start") - page_start), F.lit(b"\1")
        )
    )
    first = F.greatest(page_start - rule.context, F.lit(0))
    positions = [
        (F.col(name) - first).cast("int").alias(name)
        for name in ("centre", "start", "stop")
    ]
    window = F.struct(
        F.col("hash").alias("group"),
        *positions,
        _first_seen_in_other_document().alias("follows"),
    )
    windows = filter_by_keys(large_buckets, query_windows.select("hash")).select(
        "page_key", *_DOCUMENT_KEYS, window.alias("window")
    )
    page_windows = _collect_by_page(
        windows,
        F.col("window"),
        "windows",
        *(F.min(key).alias(key) for key in _DOCUMENT_KEYS),
    )
    page_windows = materialize(page_windows, **NUMERIC_PARQUET_OPTIONS)
    required_texts = filter_by_keys(texts, page_windows.select(*_DOCUMENT_KEYS))
    pages = required_texts.mapInArrow(
        partial(_paginate, rule, context=rule.context),
        f"{_bigint_schema(*_PAGE_KEYS)}, words BINARY",
    )
    pages = pages.select("*", _page_key(), first.alias("first")).hint("merge")
    pages = pages.join(page_windows.drop(*_DOCUMENT_KEYS), "page_key").join(
        unresolved, "page_key", "left"
    )
    padding = F.substring(
        F.lit(bytes(rule.context)), 1, (page_start - F.col("first")).cast("int")
    )
    return pages.withColumn("doubtful", F.concat(padding, "doubtful"))


def _unresolved_word_flags(rule: PassageDedupConfig, offset: Column) -> Column:
    """Return the slice of the ``doubtful`` mask for a window whose words start at ``offset``."""
    n_words = F.col("stop") - F.col("start") + rule.min_words - 1
    return F.substring("doubtful", (offset + 1).cast("int"), n_words.cast("int"))


def _find_known_spans(
    rule: PassageDedupConfig,
    is_known: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
) -> np.ndarray:
    """Return the starts of spans with at least ``min_shared`` known shingles, within concatenated sequences."""
    starts = ranges(starts, stops - starts - rule.span + 1)
    return starts[moving_sums(is_known, rule.span)[starts] >= rule.min_shared]


def _find_candidate_words(
    rule: PassageDedupConfig,
    is_unresolved: np.ndarray,
    is_known: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
) -> np.ndarray:
    """Return the unresolved words that a passage could cover if one earlier text had all the known shingles."""
    starts = _find_known_spans(rule, is_known, starts, stops)
    words = np.flatnonzero(
        is_unresolved & is_covered(starts, rule.min_words, len(is_unresolved))
    )
    is_near_known = moving_sums(np.pad(is_known, rule.reach - 1), rule.reach) > 0
    return words[
        is_near_known[words] & is_near_known[words + rule.reach - rule.shingle_words]
    ]


class _PageBatch:
    """A batch of pages to search, concatenated into flat arrays."""

    def __init__(self, rule: PassageDedupConfig, pages: pa.RecordBatch) -> None:
        self.rule, self.pages = rule, pages
        self.words, self.bounds = _unpack_binary(pages["words"], np.uint32)
        self.starts, self.stops = (
            self.bounds[:-1],
            self.bounds[1:] - rule.shingle_words + 1,
        )
        masks = zip(
            pages["doubtful"].fill_null(b"").to_pylist(),
            np.diff(self.bounds).tolist(),
            strict=True,
        )
        self.is_doubtful = np.frombuffer(
            b"".join(mask.ljust(n, b"\0") for mask, n in masks), bool
        )

    @cached_property
    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.pages)), np.diff(self.bounds))

    @cached_property
    def shingles(self) -> np.ndarray:
        return shingle_hashes(self.words, self.rule.shingle_words)

    @classmethod
    def portions(
        cls, rule: PassageDedupConfig, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[_PageBatch]:
        for batch in batches:
            for offset in range(0, len(batch), _PAGES_PER_BATCH):
                yield cls(rule, batch.slice(offset, _PAGES_PER_BATCH))

    def _listed(self, column: str, *fields: str) -> list[np.ndarray]:
        """Flatten a list column and return each element's page index and the given fields."""
        lists = self.pages[column]
        page = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
        return [page, *(lists.flatten().field(name).to_numpy() for name in fields)]

    def window_shingles(self) -> np.ndarray:
        """Return each shingle in or near a window once, with ``asks`` set if within a span of an unresolved word."""
        rule = self.rule
        page, start, stop = self._listed("windows", "start", "stop")
        starts = self.starts[page] + np.maximum(start - rule.context, 0)
        stops = np.minimum(
            self.starts[page] + stop + rule.span - 1 + rule.context, self.stops[page]
        )
        starts, stops = merge_intervals(starts, stops)
        positions = ranges(starts, stops - starts)
        is_query = (
            moving_sums(
                np.pad(self.is_doubtful, rule.min_words), 2 * rule.min_words + 1
            )[positions]
            > 0
        )
        page = self.owners[positions]
        page_keys = {name: self.pages[name].to_numpy()[page] for name in _PAGE_KEYS}
        return records(
            _SHINGLE,
            hash=self.shingles[positions],
            **page_keys,
            place=positions - self.starts[page],
            asks=is_query,
        )

    def _next_to(self, words: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return the positions of the known shingles on the lower-frequency side of each word."""
        rule = self.rule
        page = self.owners[words, None, None]
        sides = (
            words[:, None, None]
            + [[1 - rule.reach], [1 - rule.shingle_words]]
            + np.arange(rule.reach)
        )
        frequencies = counts.take(sides, mode="clip") * (
            (sides >= self.starts[page]) & (sides < self.stops[page])
        )
        rarer_side = np.arange(len(words)), frequencies.sum(axis=2).argmin(axis=1)
        return np.unique(sides[rarer_side][frequencies[rarer_side] > 0])

    def _rarest_over(self, is_candidate: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Prefix-filter spans that cover a candidate word, returning the positions of known prefix shingles.

        The prefix is a span's ``slack + 1`` rarest shingles. Any similar span must contain one of them.
        """
        rule = self.rule
        starts = _find_known_spans(rule, counts > 0, self.starts, self.stops)
        starts = starts[moving_sums(is_candidate, rule.min_words)[starts] > 0]
        ranks = counts[: len(self.shingles)] << 20 | (self.shingles >> 44).view(
            np.int64
        )
        is_rarest = np.zeros(len(counts), bool)
        for chunk in np.array_split(
            starts[:, None], len(starts) // _SPANS_PER_BATCH + 1
        ):
            order = np.argpartition(
                ranks[chunk + np.arange(rule.span)], rule.slack, axis=1
            )
            is_rarest[chunk + order[:, : rule.slack + 1]] = True
        return np.flatnonzero(is_rarest & (counts > 0))

    def hopes(self) -> pa.RecordBatch:
        """Return pages whose unresolved words can still match given the ``known`` shingles, with their ``probes``.

        Any text with a passage covering such a word contains at least one probe. Two sets of shingles have this
        property, and each page uses the one with the lower total frequency.
        """
        counts = np.zeros(len(self.owners), np.int64)
        is_candidate = np.zeros(len(self.owners), bool)
        page, position, n = self._listed("known", "place", "n")
        counts[self.starts[page] + position] = n
        words = _find_candidate_words(
            self.rule, self.is_doubtful, counts > 0, self.starts, self.stops
        )
        is_candidate[words] = True
        probe_sets = self._next_to(words, counts), self._rarest_over(
            is_candidate, counts
        )
        rarer_set = np.argmin(
            [
                np.bincount(self.owners[pos], counts[pos], len(self.pages))
                for pos in probe_sets
            ],
            axis=0,
        )
        positions = np.sort(
            np.concatenate(
                [
                    pos[rarer_set[self.owners[pos]] == i]
                    for i, pos in enumerate(probe_sets)
                ]
            )
        )
        masks = pa.array(
            [
                is_candidate[start:stop].tobytes()
                for start, stop in pairwise(self.bounds)
            ],
            pa.binary(),
        )
        offsets = positions.searchsorted(self.bounds)
        probes = pa.StructArray.from_arrays(
            [self.shingles[positions].view(np.int64), counts[positions]], ["hash", "n"]
        )
        candidates = self.pages.select(["page_key"]).append_column("doubtful", masks)
        return candidates.append_column(
            "probes", pa.ListArray.from_arrays(offsets, probes)
        ).filter(np.diff(offsets) > 0)

    def _keys_within(
        self, page: np.ndarray, lows: np.ndarray, highs: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """For each distinct anchor key per range, return the range index, the key and whether its page probes it."""
        anchor_page, position, key = self._listed("anchors", "place", "key")
        keys, codes = np.unique(key, return_inverse=True)
        order = np.argsort(positions := (anchor_page << 32) + position)
        starts, stops = positions[order].searchsorted(
            [(page << 32) + lows, (page << 32) + highs + 1]
        )
        range_codes = (
            np.repeat(np.arange(len(page)), stops - starts) << 32
            | codes[order][ranges(starts, stops - starts)]
        )
        range_codes.sort()
        range_idx, code = np.divmod(range_codes[find_runs(range_codes)[0]], 1 << 32)
        probes = self.pages["probes"]
        probe_page = np.repeat(
            np.arange(len(probes)), probes.value_lengths().fill_null(0).to_numpy()
        )
        probe_codes = (
            probe_page << 32
            | pc.index_in(probes.flatten(), pa.array(keys))
            .fill_null(len(keys))
            .to_numpy()
        )
        return (
            range_idx,
            keys[code],
            pc.is_in(page[range_idx] << 32 | code, pa.array(probe_codes)).to_numpy(
                zero_copy_only=False
            ),
        )

    def excerpts(self, chunk_idx: int, n_chunks: int) -> pa.RecordBatch:
        """Return each window's words and context if they contain an anchor, for one chunk of the groups."""
        rule = self.rule
        is_later = (
            self.pages["windows"]
            .flatten()
            .field("follows")
            .to_numpy(zero_copy_only=False)
        )
        windows = [
            *self._listed("windows", "group", "centre", "start", "stop"),
            is_later,
        ]
        selected = np.flatnonzero(windows[1] % n_chunks == chunk_idx)
        page, group, centre, start, stop, has_earlier_doc = (
            field[selected] for field in windows
        )
        origin = np.maximum(start - rule.context, 0)
        end = stop + rule.min_words - 1
        base = self.bounds[page]
        limit = self.bounds[page + 1]
        mask_bounds = np.array([base + start, np.minimum(base + end, limit)])
        is_unresolved = has_earlier_doc & np.less(
            *np.flatnonzero(self.is_doubtful).searchsorted(mask_bounds)
        )
        last_shingle = end + rule.context - rule.shingle_words
        window, keys, is_probe = self._keys_within(
            page, origin - _ANCHOR_WORDS, last_shingle
        )
        is_query = is_probe & is_unresolved[window]
        window_indices = np.arange(len(page) + 1)
        offsets = window.searchsorted(window_indices)
        has_anchor = np.diff(offsets) > 0
        masks = _pack_binary(
            self.is_doubtful,
            mask_bounds[0],
            np.where(is_unresolved, mask_bounds[1], mask_bounds[0]),
        )
        stops = np.where(
            has_anchor, np.minimum(base + end + rule.context, limit), base + origin
        )
        columns = {
            "group": group,
            **{name: self.pages[name].take(page) for name in _DOCUMENT_KEYS},
            "origin": self.pages["first"].to_numpy()[page] + origin,
            "centre": (centre - origin).astype(np.int64),
            "lead": (start - origin).astype(np.int64),
            "doubtful": pc.if_else(is_unresolved, masks, None),
            "words": _pack_binary(self.words, base + origin, stops),
            "asked": pa.ListArray.from_arrays(
                window[is_query].searchsorted(window_indices), keys[is_query]
            ),
            "held": pa.ListArray.from_arrays(offsets, keys),
        }
        return pa.record_batch(columns).filter(has_anchor)


def _prune_pages(pages: DataFrame, rule: PassageDedupConfig) -> DataFrame:
    """Keep pages containing any page's ``probes``, record the hits as ``anchors``, and unflag unmatchable words."""

    def emit_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        return map(_PageBatch.window_shingles, _PageBatch.portions(rule, batches))

    def select_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(
            _PageBatch.hopes,
            _PageBatch.portions(rule, iter_with_memory_release(batches)),
        )

    def anchor_key(shingle: Column) -> Column:
        # Shingles in more excerpts than fit in a tile share one key, as each would otherwise replicate most of a group.
        return F.when(
            shingle["n"] <= 2 * _TILE_BLOCK_BYTES // (4 * rule.min_words),
            shingle["hash"],
        ).otherwise(0)

    n_shards = estimate_shard_count(
        (pages.agg(F.sum(F.octet_length("words"))).first()[0] or 0) / 4
    )
    shingles = find_repeated_entries(
        pages, emit_shingles, _SHINGLE, n_shards, _DOCUMENT_KEYS, wanted_by="asks"
    )
    shingles = shingles.withColumn("page", F.col("page").cast("long")).select(
        "*", _page_key()
    )
    known = shingles.filter(
        (F.col("asks") == 1) & _first_seen_in_other_document()
    ).select("page_key", "place", "n")
    known = _collect_by_page(known, F.struct("place", "n"), "known")
    query_pages = (
        pages.dropna(subset="doubtful").drop("windows").join(known, "page_key")
    )
    schema = "page_key BIGINT, doubtful BINARY, probes ARRAY<STRUCT<hash: BIGINT, n: BIGINT>>"
    page_probes = materialize(query_pages.mapInArrow(select_probes, schema))
    anchors = filter_by_keys(
        shingles, page_probes.select(F.explode("probes.hash").alias("hash"))
    )
    position = F.col("place") - F.col("place") % _ANCHOR_WORDS
    anchors = anchors.select(
        "page_key",
        position.alias("place"),
        anchor_key(F.struct("hash", "n")).alias("key"),
    )
    anchors = _collect_by_page(anchors.distinct(), F.struct("place", "key"), "anchors")
    anchored_pages = pages.drop("doubtful").join(anchors, "page_key")
    return anchored_pages.join(
        page_probes.withColumn("probes", F.transform("probes", anchor_key)).hint(
            "merge"
        ),
        "page_key",
        "left",
    )


def _candidate_excerpts(
    pages: DataFrame, chunk_idx: int, n_chunks: int, rule: PassageDedupConfig
) -> DataFrame:
    """Return excerpts for a chunk's anchored windows that share a min-hash (``group``) with an unresolved window.

    ``held`` lists all anchor keys of an excerpt, and ``asked`` lists those that are probes of its own page.
    Identical excerpts are kept only for the earliest text. The others are exact duplicates and are removed anyway.
    """

    def extract_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            batch.excerpts(chunk_idx, n_chunks)
            for batch in _PageBatch.portions(rule, iter_with_memory_release(batches))
        )

    windows = pages.dropna(subset="doubtful").select("doubtful", F.inline("windows"))
    is_unresolved = F.col("follows") & F.contains(
        _unresolved_word_flags(rule, F.col("start")), F.lit(b"\1")
    )
    query_groups = windows.filter(
        (F.pmod("group", n_chunks) == chunk_idx) & is_unresolved
    ).select("group")
    location_schema = _bigint_schema(
        "group", *_DOCUMENT_KEYS, "origin", "centre", "lead"
    )
    schema = f"{location_schema}, doubtful BINARY, words BINARY, asked ARRAY<BIGINT>, held ARRAY<BIGINT>"
    excerpts = filter_by_keys(pages.mapInArrow(extract_excerpts, schema), query_groups)
    excerpts = materialize(
        excerpts.withColumn("content", F.xxhash64("group", "centre", "words"))
    )
    earliest = excerpts.groupBy("content").agg(
        F.min(F.struct(*_DOCUMENT_KEYS)).alias("first")
    )
    return filter_by_keys(excerpts, earliest.select("content", "first.*")).drop(
        "content"
    )


def _split_large_groups(variants: DataFrame) -> DataFrame:
    """Split each group larger than a tile into one group per anchor to reduce pairwise comparisons."""
    is_large = (F.sum(F.octet_length("words")) > 2 * _TILE_BLOCK_BYTES).alias(
        "is_large"
    )
    large_groups = materialize(
        variants.groupBy("group").agg(is_large).filter("is_large")
    )
    key = F.explode_outer(F.when(F.col("is_large"), F.col("held")))
    group = F.when(F.isnull("key"), F.col("group")).otherwise(
        F.xxhash64("group", "key")
    )
    unresolved_mask = F.when(
        F.isnull("key") | F.array_contains("asked", F.col("key")), F.col("doubtful")
    )
    keyed = skew_join(variants, large_groups, ["group"], "left").withColumn("key", key)
    return keyed.withColumns({"group": group, "doubtful": unresolved_mask}).drop(
        "is_large", "key", "held", "asked"
    )


class _TileIndex:
    """An inverted index by tile and shingle over a batch of excerpts, concatenated in document order.

    A match is an ``(excerpt, source, start, end)`` row for a word range in one excerpt that duplicates another.
    """

    def __init__(self, rule: PassageDedupConfig, excerpts: pa.RecordBatch) -> None:
        self.rule, self.excerpts = rule, excerpts
        words, bounds = _unpack_binary(excerpts["words"], np.uint32)
        self.starts = bounds[:-1]
        self.stops = bounds[1:] - rule.shingle_words + 1
        self.centres = self.starts + excerpts["centre"].to_numpy()
        self.owners = np.repeat(
            np.arange(len(excerpts), dtype=np.int32), np.diff(bounds)
        )
        masks, mask_bounds = _unpack_binary(excerpts["doubtful"], bool)
        self.is_doubtful = np.zeros(len(words), bool)
        self.is_doubtful[
            ranges(self.starts + excerpts["lead"].to_numpy(), np.diff(mask_bounds))
        ] = masks
        self.shingles = shingle_hashes(words, rule.shingle_words)
        self.shingles += np.repeat(
            excerpts["tile"].to_numpy().view(np.uint64), np.diff(bounds)
        )[: len(self.shingles)]

        # Pad the codes so that any two excerpts can be aligned without indexing out of bounds.
        codes = (
            pa.array(self.shingles)
            .dictionary_encode()
            .indices.to_numpy()
            .astype(np.int64)
        )
        self.margin = np.diff(bounds).max() + rule.span
        self.codes_from = sliding_window_view(np.pad(codes, self.margin), self.margin)
        self.is_own = np.zeros(codes.max() + 1, bool)

        # The posting list for the shingle at ``pos`` starts at ``holders[heads[pos]]``.
        # Its first ``n_earlier[pos]`` entries are excerpts of earlier texts.
        positions = ranges(self.starts, self.stops - self.starts)
        entries = np.sort(codes[positions] << 32 | positions)
        index = entries & 0xFFFFFFFF
        self.holders = self.owners[index].astype(np.int64)
        ranks = (
            _group_starts(excerpts, _DOCUMENT_KEYS).searchsorted(
                np.arange(len(excerpts)), "right"
            )
            - 1
        )
        posting_starts = np.repeat(*find_runs(entries >> 32))
        self.heads, self.n_earlier = np.zeros((2, len(words)), np.int32)
        self.heads[index] = posting_starts
        self.n_earlier[index] = (
            np.repeat(*find_runs(posting_starts * len(excerpts) + ranks[self.holders]))
            - posting_starts
        )

    def _rarer_sides(self, words: np.ndarray) -> np.ndarray:
        """Return the shingle positions on the lower-frequency side of each word.

        Positions outside the word's excerpt are set to 0, which has no earlier occurrences.
        """
        rule = self.rule
        target = self.owners[words, None, None]
        sides = (
            words[:, None, None]
            + [[1 - rule.reach], [1 - rule.shingle_words]]
            + np.arange(rule.reach)
        )
        sides[(sides < self.starts[target]) | (sides >= self.stops[target])] = 0
        return sides[
            np.arange(len(words)), self.n_earlier[sides].sum(axis=2).argmin(axis=1)
        ]

    def _holders(self, positions: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """For each target excerpt, flag the excerpts of earlier texts that share a shingle at any of its positions."""
        is_candidate = np.zeros(len(targets) * len(self.starts), bool)
        _, unique_idx = np.unique(
            self.owners[positions].astype(np.int64) << 32 | self.heads[positions],
            return_index=True,
        )
        positions = positions[unique_idx]
        row_offsets = targets.searchsorted(self.owners[positions]) * len(self.starts)
        n_earlier = self.n_earlier[positions]
        for chunk in _chunk_slices(n_earlier):
            postings = self.holders[
                ranges(self.heads[positions[chunk]], n_earlier[chunk])
            ]
            is_candidate[row_offsets[chunk].repeat(n_earlier[chunk]) + postings] = True
        return is_candidate.reshape(len(targets), -1)

    def _are_likely(
        self,
        sources: np.ndarray,
        target: int,
        start: int,
        stop: int,
        is_strict: bool = False,
    ) -> np.ndarray:
        """Flag sources with a span that shares enough of the target's shingles, within the aligned range.

        Unless ``is_strict`` is set, shingles from excerpts adjacent to a source may also be counted.
        """
        target_codes = self.codes_from[
            self.margin + self.starts[target],
            : self.stops[target] - self.starts[target],
        ]
        source_starts = self.centres[sources] + (start - self.centres[target])
        # The centre of a merged window may lie far outside its excerpt.
        rows = np.minimum(
            np.maximum(self.margin + source_starts, 0), len(self.codes_from) - 1
        )
        self.is_own[target_codes] = True
        is_shared = self.is_own.take(self.codes_from[rows, : stop - start])
        self.is_own[target_codes] = False
        if is_strict:
            positions = source_starts[:, None] + np.arange(stop - start)
            is_shared &= (positions >= self.starts[sources, None]) & (
                positions < self.stops[sources, None]
            )
        return (
            moving_sums(is_shared, self.rule.span).max(axis=1) >= self.rule.min_shared
        )

    def _likely_sources(
        self, words: np.ndarray, is_candidate: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield ordered batches of candidate sources that may have a passage covering any of an excerpt's words."""
        rule, target = self.rule, self.owners[words[0]]
        start = max(words[0] - rule.min_words + 1, self.starts[target])
        stop = min(words[-1] + rule.span, self.stops[target])
        candidates = is_candidate.nonzero()[0]
        for offset in range(0, len(candidates), _SOURCES_PER_BATCH):
            sources = candidates[offset : offset + _SOURCES_PER_BATCH]
            sources = sources[self._are_likely(sources, target, start, stop)]
            yield from filter(len, (sources[:_FIRST_SOURCES], sources[_FIRST_SOURCES:]))

    def _matches(
        self, target: np.ndarray, source: np.ndarray, words: np.ndarray
    ) -> np.ndarray:
        """Align pairs of excerpts on their centres and return the matches that cover any of the words."""
        shift = self.centres[target] - self.centres[source]
        first = np.maximum(self.starts[target], self.starts[source] + shift)
        stop = np.minimum(self.stops[target], self.stops[source] + shift)
        match_batches = (
            matches
            for _, matches in _compare_sequences(
                self.rule, self.shingles, first, first - shift, stop - first
            )
        )
        pair, start, end = np.concatenate(
            [np.zeros((0, 3), np.int64), *match_batches]
        ).T
        covers_word = words.searchsorted(start) < words.searchsorted(end)
        return np.column_stack([target[pair], source[pair], start, end])[covers_word]

    def _take(
        self, word: int, side: np.ndarray, matches: np.ndarray
    ) -> list[list[int]]:
        """Accept matches that resolve words, trying sources that may cover ``word`` up to the first one that does."""
        rule = self.rule
        sources = matches[:, 1]
        accepted = []
        last_source = None
        is_candidate = np.zeros(len(self.starts), bool)
        for offset, n in set(
            zip(self.heads[side].tolist(), self.n_earlier[side].tolist(), strict=True)
        ):
            is_candidate[self.holders[offset : offset + n]] = True
        is_eligible = is_candidate[sources]
        is_eligible &= self._are_likely(
            sources,
            self.owners[word],
            word - rule.min_words + 1,
            word + rule.span,
            True,
        )
        for match in matches[is_eligible].tolist():
            _, source, start, end = match
            if source != last_source and not self.is_doubtful[word]:
                break
            if self.is_doubtful[start:end].any():
                self.is_doubtful[start:end] = False
                accepted.append(match)
            last_source = source
        return accepted

    def _cover(
        self,
        words: np.ndarray,
        sides: np.ndarray,
        matches: np.ndarray,
        remaining_sources: Iterator[np.ndarray],
    ) -> Iterator[list[int]]:
        """For each unresolved word in an excerpt, try sources in order until a passage covers it or none remain."""
        for word, side in zip(words.tolist(), sides, strict=True):
            pending = matches
            while self.is_doubtful[word]:
                if len(pending) and (accepted := self._take(word, side, pending)):
                    yield from accepted
                    words = words[self.is_doubtful[words]]
                    matches = matches[
                        words.searchsorted(matches[:, 2])
                        < words.searchsorted(matches[:, 3])
                    ]
                if (
                    not self.is_doubtful[word]
                    or (sources := next(remaining_sources, None)) is None
                ):
                    break
                pending = self._matches(
                    np.full(len(sources), self.owners[word]), sources, words
                )
                matches = np.concatenate([matches, pending])
            if self.is_doubtful[word] and not len(matches):
                return

    def _search(self, words: np.ndarray) -> Iterator[list[int]]:
        """Yield accepted matches for the words, comparing all their excerpts with their first sources in one batch."""
        sides, (run_starts, n_words) = self._rarer_sides(words), find_runs(
            self.owners[words]
        )
        targets = self.owners[words[run_starts]]
        word_slices = list(map(slice, run_starts, run_starts + n_words))
        candidate_masks = self._holders(
            np.flatnonzero(np.bincount(sides[self.n_earlier[sides] > 0])), targets
        )
        sources = [
            self._likely_sources(words[word_slice], mask)
            for word_slice, mask in zip(word_slices, candidate_masks, strict=True)
        ]
        first_sources = [next(source_iter, run_starts[:0]) for source_iter in sources]
        matches = self._matches(
            np.repeat(targets, list(map(len, first_sources))),
            np.concatenate(first_sources),
            words,
        )
        for word_slice, target_matches, remaining_sources in zip(
            word_slices,
            np.split(matches, matches[:, 0].searchsorted(targets[1:])),
            sources,
        ):
            yield from self._cover(
                words[word_slice], sides[word_slice], target_matches, remaining_sources
            )

    def passages(self) -> pa.RecordBatch:
        """Return passages covering all unresolved words that match an earlier text in the same tile."""
        candidate_words = _find_candidate_words(
            self.rule, self.is_doubtful, self.n_earlier > 0, self.starts, self.stops
        )
        chunks = zip(
            *find_runs(self.owners[candidate_words] // _EXCERPTS_PER_BATCH), strict=True
        )
        accepted = [
            match
            for offset, n in chunks
            for match in self._search(candidate_words[offset : offset + n])
        ]
        target, source, start, end = np.array(accepted, np.int64).reshape(-1, 4).T
        ids, variants, origins = (
            self.excerpts[name].to_numpy() for name in [*_DOCUMENT_KEYS, "origin"]
        )
        doc_offset = origins[target] - self.starts[target]
        return pa.record_batch(
            [
                ids[target],
                variants[target],
                start + doc_offset,
                end + doc_offset,
                ids[source],
            ],
            _PASSAGE_COLUMNS,
        )


def _search_variants(variants: DataFrame, rule: PassageDedupConfig) -> DataFrame:
    """Find passages that cover unresolved words and match an earlier variant in the same group."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles = _rebatch_by_group(
            iter_with_memory_release(batches), ["tile"], _EXCERPTS_PER_BATCH
        )
        return filter(len, (_TileIndex(rule, batch).passages() for batch in tiles))

    # Excerpts with no unresolved words need not be compared with each other, so they share one part.
    node = F.xxhash64(*_DOCUMENT_KEYS, "origin", "centre")
    part = F.when(F.isnull("doubtful"), 0).otherwise(node)
    members = _split_large_groups(variants).withColumns({"node": node, "part": part})
    tiles = assign_tiles(members, F.octet_length("words"), _TILE_BLOCK_BYTES).drop(
        "group", "node", "part", "side"
    )
    tiles = tiles.repartition(task_count(variants), "tile")
    return tiles.sortWithinPartitions(
        "tile", *_DOCUMENT_KEYS, "origin", "centre"
    ).mapInArrow(search_partition, _bigint_schema(*_PASSAGE_COLUMNS))


def _find_passages(
    texts: DataFrame, n_bytes: int, rule: PassageDedupConfig
) -> DataFrame:
    """Return ``(id, variant, start, end, source)`` for word ranges duplicated from ``source``. Ranges may overlap."""
    repeated = _find_repeated_windows(texts, n_bytes, rule)
    run_step = partial(materialize_result, texts.sparkSession)

    def verify_candidates() -> DataFrame:
        candidates = _with_words(
            _compute_alignments(_find_collisions(repeated), rule), texts, rule
        )
        return candidates.mapInArrow(
            partial(_verify, rule),
            f"{_bigint_schema(*_PASSAGE_COLUMNS, 'content', 'page')}, doubtful BINARY",
        )

    verified = run_step(verify_candidates, **NUMERIC_PARQUET_OPTIONS)
    unresolved = verified.dropna(subset="doubtful").select(*_PAGE_KEYS, "doubtful")
    pages = run_step(
        lambda: _prune_pages(
            run_step(lambda: _pages_to_search(repeated, unresolved, texts, rule)), rule
        )
    )
    n_chunks = 1 if is_small_input(pages) else _N_CHUNKS

    def search_chunk(chunk_idx: int) -> DataFrame:
        return _search_variants(
            run_step(lambda: _candidate_excerpts(pages, chunk_idx, n_chunks, rule)),
            rule,
        )

    near_matches = union_all(
        run_step(partial(search_chunk, chunk_idx)) for chunk_idx in range(n_chunks)
    )
    unmatched = verified.dropna(subset="content").drop("page", "doubtful")
    doc_key = F.struct(*_DOCUMENT_KEYS)
    content_docs = unmatched.groupBy("content").agg(
        F.min(doc_key).alias("first"), F.max(doc_key).alias("last")
    )
    shared_content = materialize(
        content_docs.filter(F.col("first") != F.col("last")).drop("last")
    )
    duplicates = skew_join(unmatched, shared_content, ["content"]).filter(
        doc_key != F.col("first")
    )
    exact_matches = duplicates.select(*_DOCUMENT_KEYS, "start", "end", "first.id")
    return (
        verified.dropna(subset="source")
        .select(*_PASSAGE_COLUMNS)
        .union(exact_matches)
        .union(near_matches)
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches, _TEXT_BYTES_PER_BATCH):
        (data, offsets), passages = utf8_bytes(block["text"]), block["found"].flatten()
        word_starts, word_ends = find_word_offsets(data, offsets)
        # Put the document index in the upper 32 bits so passages from different documents are never merged.
        block_offset = np.repeat(
            np.arange(len(block)) << 32, block["found"].value_lengths().to_numpy()
        )
        starts, ends = merge_intervals(
            passages.field("start").to_numpy() + block_offset,
            passages.field("end").to_numpy() + block_offset,
        )
        doc_idx = starts >> 32
        starts = starts & 0xFFFFFFFF
        ends = ends & 0xFFFFFFFF
        span_offsets, first_word = (
            doc_idx.searchsorted(np.arange(len(block) + 1)),
            word_starts.searchsorted(offsets)[doc_idx],
        )
        spans = pa.ListArray.from_arrays(
            span_offsets, pa.StructArray.from_arrays([starts, ends], ["start", "end"])
        )
        keep_starts = np.insert(
            word_ends[first_word + ends - 1], span_offsets[:-1], offsets[:-1]
        )
        keep_stops = np.insert(
            word_starts[first_word + starts], span_offsets[1:], offsets[1:]
        )
        segments = [
            data[start:stop]
            for start, stop in zip(
                keep_starts.tolist(), keep_stops.tolist(), strict=True
            )
        ]
        texts = [
            b"".join(segments[start:stop])
            for start, stop in pairwise(span_offsets + np.arange(len(span_offsets)))
        ]
        cleaned = {
            "text": pa.array(texts, pa.binary()).view(pa.string()),
            "spans": spans,
        }
        yield pa.record_batch(
            {"doc_id": block["doc_id"], **cleaned, "source_ids": block["source_ids"]}
        )


def _source_ids() -> Column:
    return F.sort_array(
        F.collect_set(F.nullif("source", F.lit(NULL_ID_SENTINEL)))
    ).alias("source_ids")


def remove_repeated_passages(
    docs: DataFrame, rule: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Deduplicate passages across documents.

    Each row returns ``doc_id``, the cleaned ``text``, ``n_passages``, ``removed_words``, ``spans`` and ``source_ids``.

    ``spans`` holds zero-based, end-exclusive word ranges of at least ``min_words`` words. Words are compared by hash
    after ASCII lowercasing. A passage is kept in the document with the smallest id (nulls last), and repetition
    within a single document is not removed. Null, empty and short texts are returned unchanged. Duplicate rows count
    as one document and get the same result. Different texts that share an id count as separate documents.
    """
    size_aggs = (
        F.count("*"),
        F.count_distinct("doc_id"),
        F.sum(F.octet_length(text_or_empty())),
    )
    n_rows, n_ids, n_bytes = docs.agg(*size_aggs).first()
    # If ids are unique, windows do not need a text hash to identify their document.
    variant = F.lit(0).cast("long") if n_ids == n_rows else row_key()["variant"]
    key_cols = row_key()["id"].alias("id"), variant.alias("variant")
    rows = docs.select(
        *key_cols, F.col("doc_id").cast("long"), F.col("text").cast("string")
    )
    texts = (rows if n_ids == n_rows else rows.dropDuplicates(_DOCUMENT_KEYS)).select(
        *_DOCUMENT_KEYS, text_or_empty()
    )
    with freeing_shuffles(docs.sparkSession):
        passages = materialize_result(
            docs.sparkSession, lambda: _find_passages(texts, n_bytes or 0, rule)
        )

    passages_by_doc = passages.groupBy(*_DOCUMENT_KEYS).agg(
        F.collect_list(F.struct("start", "end")).alias("found"), _source_ids()
    )
    matched = skew_join(
        filter_by_keys(rows, passages.select(*_DOCUMENT_KEYS)),
        passages_by_doc,
        _DOCUMENT_KEYS,
    )
    schema = "doc_id BIGINT, text STRING, spans ARRAY<STRUCT<start: BIGINT, end: BIGINT>>, source_ids ARRAY<BIGINT>"
    unmatched = filter_by_keys(rows, passages.select(*_DOCUMENT_KEYS), "anti").select(
        "doc_id", "text", F.array(), F.array()
    )
    removed_words = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    counts = F.size("spans").cast("long").alias("n_passages"), removed_words.alias(
        "removed_words"
    )
    cleaned = matched.mapInArrow(_remove_spans, schema).union(unmatched)
    return cleaned.select("doc_id", "text", *counts, "spans", "source_ids")
