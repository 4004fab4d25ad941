"""Tokenize documents and split them into pieces that fit in a training sequence."""

from __future__ import annotations

import json
import os
import string
import zlib
from collections.abc import Iterator
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from firmario.llm.arrays import (
    WHITE_SPACE,
    byte_lookup_table,
    ranges,
    iter_with_memory_release,
    iter_text_blocks,
    utf8_bytes,
)
from firmario.llm.corpus import prepare_for_python, select_texts

MAX_CACHE_BYTES = 24 << 20
_BLOCK_BYTES = 2 << 20
_BYTES_PER_CALL = 64 << 10
_PIECES_SCHEMA = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids_crc32 BIGINT, ids ARRAY<INT>"
# UTF-8 lead bytes of non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


def resolve_tokenizer_file(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def _splits_at_words(definition: dict) -> bool:
    """Check whether the tokenizer splits only on the byte-level regex, as ``_pretokenize`` assumes."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    is_supported = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    is_supported = (
        is_supported
        and not pre_tokenizer["add_prefix_space"]
        and not definition["normalizer"]
    )
    return is_supported and all(
        token["special"] for token in definition["added_tokens"]
    )


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at guaranteed byte-level regex boundaries, returning the fragments and per-text offsets into them."""
    data, offsets = utf8_bytes(texts)
    graphic = byte_lookup_table(range(0x21, 0x7F))
    space = byte_lookup_table(WHITE_SPACE)
    starts_non_space = graphic | byte_lookup_table(
        range(0xC0, 0x100)
    ) & ~byte_lookup_table(_UNICODE_SPACE_LEAD_BYTES)
    split_table = np.outer(
        byte_lookup_table(string.ascii_letters.encode()),
        byte_lookup_table(string.punctuation.encode()),
    )
    split_table |= np.outer(graphic, space)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = split_table.ravel()[data[:-1].astype(np.uint16) << 8 | data[1:]]
    precedes_non_space = starts_non_space[data[1:]]
    # A single newline is its own fragment, whereas a space attaches to the text that follows it.
    is_boundary[1:-1] |= (
        is_boundary[:-2] & (data[:-1] == ord("\n")) & precedes_non_space
    )
    is_text_boundary = np.zeros(len(data) + 1, bool)
    is_text_boundary[offsets] = True
    is_boundary[:-2] |= (
        (data[:-1] == ord(" ")) & precedes_non_space & ~is_text_boundary[1:-1]
    )
    boundaries = np.flatnonzero(is_boundary | is_text_boundary)
    fragments = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return fragments, np.searchsorted(boundaries, offsets)


def encode_texts(
    tokenizer: Tokenizer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Encode texts into a flat array of token ids and the ``len(texts) + 1`` offsets that delimit each text's ids."""
    ids, lengths = [np.zeros(0, np.int32)], [0]
    for block in iter_text_blocks([pa.record_batch({"text": texts})], _BYTES_PER_CALL):
        encodings = tokenizer.encode_batch_fast(
            block["text"].to_numpy(zero_copy_only=False), add_special_tokens=False
        )
        id_lists = [encoding.ids for encoding in encodings]
        ids.append(np.fromiter(chain.from_iterable(id_lists), np.int32))
        lengths += map(len, id_lists)
    return np.concatenate(ids), np.cumsum(lengths)


class CachingEncoder:
    """Equivalent to ``encode_texts``, but caches ids so a byte-level tokenizer encodes each distinct word once."""

    def __init__(self, definition: str) -> None:
        # A task has one core, so the tokenizer's own threads would only compete with other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._splits_at_words = _splits_at_words(json.loads(definition))
        self._known = pa.schema(
            {"fragment": pa.large_string(), "ids": pa.list_(pa.int32())}
        ).empty_table()

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not self._splits_at_words:
            return encode_texts(self._tokenizer, texts)
        fragments, text_offsets = _pretokenize(texts)
        dict_encoded = fragments.dictionary_encode()
        ids = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()[text_offsets].astype(
            np.int64
        )

    def _ids_of(self, distinct: pa.Array) -> pa.ListArray:
        indices = pc.index_in(self._known["fragment"], distinct)
        hits = indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(distinct)), hits)
        ids, offsets = encode_texts(self._tokenizer, distinct.take(misses))
        new_entries = pa.table(
            [distinct.take(misses), pa.ListArray.from_arrays(offsets, ids)],
            schema=self._known.schema,
        )
        id_lists = pa.concat_tables(
            [self._known.filter(indices.is_valid()), new_entries]
        )["ids"].combine_chunks()
        if (
            len(new_entries)
            and self._known.nbytes + new_entries.nbytes <= MAX_CACHE_BYTES
        ):
            self._known = pa.concat_tables([self._known, new_entries])
        return id_lists.take(np.argsort(np.concatenate([hits, misses])))


def _split_into_pieces(
    doc_ids: pa.Array,
    ids: np.ndarray,
    doc_offsets: np.ndarray,
    max_length: int,
    eos_id: int,
) -> pa.RecordBatch:
    ids = np.insert(ids, doc_offsets[1:], eos_id).astype("<i4", copy=False)
    doc_lengths = np.diff(doc_offsets) + 1
    n_pieces = -(-doc_lengths // max_length)
    doc_index = np.repeat(np.arange(len(doc_lengths)), n_pieces)
    piece = ranges(np.zeros_like(doc_lengths), n_pieces)
    stop = doc_lengths[doc_index] - (n_pieces[doc_index] - 1 - piece) * max_length
    length = np.minimum(stop, max_length)
    offsets = np.concatenate([[0], np.cumsum(length)])
    checksums = [zlib.crc32(ids[begin:end]) for begin, end in pairwise(offsets)]
    columns = {
        "doc_id": doc_ids.take(doc_index),
        "piece": piece.astype(np.int32),
        "start": stop - length,
        "length": length,
    }
    return pa.record_batch(
        {
            **columns,
            "ids_crc32": checksums,
            "ids": pa.ListArray.from_arrays(offsets, ids),
        }
    )


def tokenize_pieces(
    docs: DataFrame, tokenizer_path: str | Path, max_length: int, eos_id: int
) -> DataFrame:
    """Tokenize documents, returning one ``(doc_id, piece, start, length, ids_crc32, ids)`` row per piece.

    ``eos_id`` is appended to each document's token ids, so null or empty text yields only that id. Documents longer
    than ``max_length`` are split into full-length pieces, except that the first may be shorter. Each input row is
    treated as a document, even if its id is null or duplicated. Special token strings are encoded as ordinary text.
    ``ids_crc32`` is the checksum of the ids as little-endian 32-bit integers. The tokenizer file is read on the
    driver and broadcast to the executors.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, so storing the encoder there preserves its cache.
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = CachingEncoder(broadcast.value["definition"])
        for block in iter_with_memory_release(iter_text_blocks(batches, _BLOCK_BYTES)):
            yield _split_into_pieces(
                block["doc_id"],
                *broadcast.value["encoder"](block["text"]),
                max_length,
                eos_id,
            )

    return prepare_for_python(select_texts(docs)).mapInArrow(
        tokenize_partition, _PIECES_SCHEMA
    )
