import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from firmario.llm.packing import build_sequences, pack_pieces
from firmario.llm.patterns import (
    enumerate_patterns,
    fit_repeats,
    pack_best_fit,
    plan_patterns,
)
from firmario.llm.tokenizing import (
    CachingEncoder,
    encode_texts,
    tokenize_pieces,
    resolve_tokenizer_file,
)
from firmario.workspace import materialize
from tests.comparison import assert_same_rows
from tests.llm.support import documents, make_edge_case_rows, generate_text

BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"


@cache
def tokenizer(name):
    loaded = Tokenizer.from_file(str(resolve_tokenizer_file(name)))
    loaded.encode_special_tokens = True
    return loaded


@cache
def encoder():
    return CachingEncoder(
        resolve_tokenizer_file(BYTE_LEVEL_TOKENIZER).read_text(encoding="utf-8")
    )


def reference_chunks(rows, name, capacity):
    for doc_id, text, *_ in rows:
        token_ids = tokenizer(name).encode(text or "", add_special_tokens=False).ids + [
            0
        ]
        for chunk_index, stop in enumerate(
            reversed(range(len(token_ids), 0, -capacity))
        ):
            chunk = token_ids[max(0, stop - capacity) : stop]
            yield doc_id, chunk_index, stop - len(chunk), len(chunk), zlib.crc32(
                np.array(chunk, "<u4")
            ), chunk


def assert_no_gaps(chunks, capacity):
    sequences = defaultdict(list)
    for chunk in chunks:
        sequences[chunk.sequence_id].append((chunk.offset, chunk.length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert (
            list(offsets) == [0, *accumulate(lengths[:-1])] and sum(lengths) <= capacity
        )
    return len(sequences)


@settings(max_examples=1500, deadline=None, database=None)
@given(
    st.lists(st.text("ast'le1.,é   \n\n\t\r\x1c\x85  　…🙂", max_size=14), max_size=4)
)
def test_caching_encoder_matches_uncached_encoding(texts):
    texts = pa.array(["left out ", *texts], pa.string())[1:]
    actual = encoder()(texts)
    expected = encode_texts(tokenizer(BYTE_LEVEL_TOKENIZER), texts)
    assert [array.tolist() for array in actual] == [
        array.tolist() for array in expected
    ]


@settings(max_examples=100, deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 24), st.sampled_from([1, 2, 7, 10**10])))
def test_packing_plan_matches_length_histogram(counts):
    histogram = np.array([counts.get(length, 0) for length in range(25)])
    packed_counts = Counter()
    for pattern, n_sequences in plan_patterns(histogram).items():
        assert 0 < sum(length * n for length, n in pattern) <= 24
        for length, n in pattern:
            packed_counts[length] += n * n_sequences
    assert packed_counts == counts


def test_least_squares_finds_optimal_packing_that_best_fit_misses():
    histogram = np.zeros(101, np.int64)
    histogram[[40, 30, 45, 55]] = 600, 1200, 100, 100
    patterns = enumerate_patterns(histogram)
    assert patterns.T.tolist() == [[55, 45, 0], [40, 30, 30]]
    assert fit_repeats(patterns, histogram) == pytest.approx([100, 600])
    assert (plan_patterns(histogram).total(), pack_best_fit(histogram).total()) == (
        700,
        800,
    )


@pytest.mark.parametrize(
    "name, capacity", [(BYTE_LEVEL_TOKENIZER, 2048), ("word_bpe_49k.json", 5000)]
)
def test_sequences_contain_each_token_once_and_are_nearly_full(spark, name, capacity):
    rng = random.Random(1)
    rows = [
        (i, generate_text(i, int(rng.lognormvariate(5.5, 1)))) for i in range(300)
    ] + make_edge_case_rows()
    rows += [(500 + n, " a" * (capacity - n)) for n in (0, 1, 2)] + [
        (600, "text <|endoftext|> text")
    ]
    chunks_df = tokenize_pieces(
        documents(spark, rows), resolve_tokenizer_file(name), capacity, 0
    )
    packed_df = materialize(pack_pieces(chunks_df, capacity))
    expected = list(reference_chunks(rows, name, capacity))
    actual = packed_df.collect()
    assert_same_rows([chunk[:6] for chunk in actual], expected)
    assert assert_no_gaps(actual, capacity) <= 1.01 * math.ceil(
        sum(chunk.length for chunk in actual) / capacity
    )
    sequences = {
        row.sequence_id: row.ids for row in build_sequences(packed_df).collect()
    }
    assert all(
        sequences[chunk.sequence_id][chunk.offset :][: chunk.length] == chunk.ids
        for chunk in actual
    )


def test_duplicate_chunks_get_distinct_positions(spark):
    chunks_df = spark.range(3000).selectExpr(
        "bigint(NULL) AS doc_id", "0 AS piece", "3L AS length", "'x' AS offset"
    )
    assert assert_no_gaps(pack_pieces(chunks_df, 10).collect(), 10) == 1000
    with pytest.raises(ValueError, match="3000 pieces"):
        pack_pieces(chunks_df, 2)


def test_empty_input_returns_no_sequences(spark):
    assert pack_pieces(
        tokenize_pieces(
            documents(spark, []), resolve_tokenizer_file(BYTE_LEVEL_TOKENIZER), 16, 0
        ),
        16,
    ).isEmpty()
