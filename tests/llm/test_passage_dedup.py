import random
import sys
from collections import Counter
from itertools import combinations, groupby
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from firmario.llm import passage_dedup
from firmario.llm.compact_windows import (
    compact_windows,
    moving_sums,
    shared_per_stretch,
)
from firmario.llm.passage_dedup import PassageDedupConfig, remove_repeated_passages
from firmario.llm.queries import repeated_passages
from tests.comparison import assert_same_rows
from tests.llm.support import (
    documents,
    replace_words,
    make_edge_case_rows,
    generate_text,
    words_of,
)
from tests.support import read_rows


def find_exact_duplicate_positions(rows, ngram_size):
    """Map each document ID to the word positions covered by an n-gram also found in a document with a smaller ID."""
    seen, positions = set(), {}
    for doc_id, text in sorted(rows):
        words = words_of(text)
        ngrams = [
            tuple(words[i : i + ngram_size]) for i in range(len(words) - ngram_size + 1)
        ]
        starts = [i for i, ngram in enumerate(ngrams) if ngram in seen]
        positions[doc_id] = {
            pos for start in starts for pos in range(start, start + ngram_size)
        }
        seen.update(ngrams)
    return positions


def assert_complete_and_sound(result, rows):
    must_remove = find_exact_duplicate_positions(rows, 50)
    shingle_matches = find_exact_duplicate_positions(rows, 5)
    texts = dict(rows)
    assert len(result) == len(rows) and any(must_remove.values())
    for row in result:
        removed = {pos for start, end in row.spans for pos in range(start, end)}
        assert must_remove[row.doc_id] <= removed
        assert len(removed - shingle_matches[row.doc_id]) <= len(removed) / 10
        assert all(end - start >= 50 for start, end in row.spans) and all(
            i < row.doc_id for i in row.source_ids
        )
        assert (row.n_passages, row.removed_words) == (len(row.spans), len(removed))
        assert words_of(row.text) == [
            word
            for i, word in enumerate(words_of(texts[row.doc_id]))
            if i not in removed
        ]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.lists(st.integers(0, 5), max_size=14), min_size=1, max_size=3),
    st.integers(1, 5),
)
def test_each_long_subsequence_maps_to_one_window_centered_on_its_minimum(
    sequences, min_length
):
    values = sum(sequences, [])
    stops = np.cumsum(list(map(len, sequences)))
    starts = stops - list(map(len, sequences))
    windows = compact_windows(
        np.array(values, np.uint64) << 32, starts, stops, min_length
    ).T.tolist()
    actual = [
        (i, j, c)
        for left, c, right in windows
        for i in range(left, c + 1)
        for j in range(c + 1, right + 1)
    ]
    spans = [
        (i, j)
        for start, end in zip(starts, stops)
        for i in range(start, end)
        for j in range(i + min_length, end + 1)
    ]
    expected = [(i, j, i + int(np.argmin(values[i:j]))) for i, j in spans]
    assert sorted(row for row in actual if row[1] - row[0] >= min_length) == expected


def test_deep_tree_is_built_without_per_level_passes():
    values = np.arange(5000, dtype=np.uint64) << 32
    events = []
    original_profiler = sys.getprofile()
    sys.setprofile(lambda frame, event, arg: events.append(event))
    try:
        windows = compact_windows(values, np.array([0]), np.array([5000]), 46)
    finally:
        sys.setprofile(original_profiler)
    assert windows.T.tolist() == [[pos, pos, 5000] for pos in range(4955)]
    assert events.count("c_call") < 500


@pytest.mark.parametrize("width", [1, 2, 46, 101, 255, 256, 300, 400])
def test_moving_sums_neither_overflow_nor_cross_rows(width):
    rows = [[True] * 300, [pos % 7 > 2 for pos in range(300)], [False] * 300]
    expected = [
        [sum(row[start : start + width]) for start in range(301 - width)]
        for row in rows
    ]
    assert moving_sums(np.array(rows), width).tolist() == expected


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 12), st.integers(0, 12)), min_size=4, max_size=12)
)
def test_verification_never_overestimates_window_overlap(pairs):
    target, source = np.array(pairs).T
    for start, n_shared in enumerate(shared_per_stretch(target, source, 4)[0]):
        exact = (
            Counter(target[start : start + 4]) & Counter(source[start : start + 4])
        ).total()
        assert (
            n_shared == exact
            if len(set(target)) == len(set(source)) == len(pairs)
            else n_shared <= exact
        )


@pytest.mark.parametrize("page_words", [64, 1024])
def test_removes_all_exact_duplicates_in_overlapping_excerpts(
    spark, as_if_large, page_words
):
    rng = random.Random(1)
    shared_words = generate_text("shared", 400).split()
    texts = []
    for doc_id in range(150):
        start = rng.randrange(380)
        length = rng.choice([20, 35, 45] if doc_id < 70 else [49, 50, 51, 120])
        excerpt = " ".join(shared_words[start : start + length])
        texts.append(
            "\n".join(
                [
                    generate_text(doc_id, rng.choice([0, 3, 90])),
                    excerpt,
                    generate_text(-doc_id - 1, doc_id % 7),
                ]
            )
        )
    texts += [
        "ha " * 300,
        "so " * 20 + "ha " * 80,
        "a b c " * 40,
        "b c a " * 60,
        generate_text("whole", 3000),
    ] * 2
    texts += [
        "x y " * 30,
        "y " + "x y " * 200,
        "p q r s " * 20,
        "r s " + "p q r s " * 13,
        "k l m n o k " * 40,
    ] * 2
    rows = list(enumerate(texts))
    result = remove_repeated_passages(
        documents(spark, rows), PassageDedupConfig(page_words=page_words)
    )
    assert_complete_and_sound(result.collect(), rows)


def test_query_removes_all_exact_duplicates_with_few_false_positives(spark, data_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(data_dir, "documents")]
    assert_complete_and_sound(repeated_passages(spark, data_dir).collect(), rows)


def test_removes_near_duplicate_passages_and_preserves_edge_case_rows(spark):
    passage = " ".join(f"w{i}" for i in range(80))
    variants = [
        replace_words(passage, [40]),
        passage.replace("w40 ", ""),
        passage.replace("w40", "w40 new"),
        passage.upper(),
    ]
    duplicates = [(2 + i, f"é{i} {text}\n{i}!") for i, text in enumerate(variants)] + [
        (None, f"é9 {passage}\n9!")
    ]
    rewritten = replace_words(passage, range(0, 80, 20), "anew")
    unchanged = [
        (1, passage),
        (7, rewritten),
        (8, " ".join([generate_text("twice", 60)] * 2)),
        *make_edge_case_rows(),
    ]
    result = remove_repeated_passages(documents(spark, unchanged + duplicates * 2))
    expected = [(row[0], row[1]) for row in unchanged] + [
        (i, f"é{text[1]} \n{text[1]}!") for i, text in duplicates * 2
    ]
    assert_same_rows(result.select("doc_id", "text"), expected)


def find_near_duplicate_positions(rows):
    """Map each document ID to the word positions of its near-duplicate passages.

    Compares each passage with the same offset in every earlier document. Assumes no word repeats within a document.
    """
    shingles = {
        doc_id: list(zip(*(words_of(text)[i:] for i in range(5))))
        for doc_id, text in rows
    }
    positions = {doc_id: set() for doc_id in shingles}
    for earlier_id, later_id in combinations(sorted(shingles), 2):
        matches = [
            left == right
            for left, right in zip(shingles[earlier_id], shingles[later_id])
        ]
        for is_similar, run in groupby(
            range(len(matches) - 45),
            lambda start: sum(matches[start : start + 46]) >= 41,
        ):
            starts = list(run)
            shared = [pos for pos in range(starts[0], starts[-1] + 46) if matches[pos]]
            if is_similar and shared[-1] + 5 - shared[0] >= 50:
                positions[later_id].update(range(shared[0], shared[-1] + 5))
    return positions


@pytest.mark.parametrize(("page_words", "block_bytes"), [(64, 4096), (1024, 1 << 20)])
def test_finds_near_duplicates_despite_earlier_dissimilar_variants(
    spark, monkeypatch, page_words, block_bytes
):
    # Synthetic templates: heavily edited variants come first, then the template, then slightly edited copies.
    monkeypatch.setattr(passage_dedup, "_TILE_BLOCK_BYTES", block_bytes)
    rng, rows, expected = random.Random(2), [], {}
    for length in (60, 60, 150):
        template = " ".join(f"t{len(rows)}w{i}" for i in range(length))
        texts = [
            replace_words(template, range(offset, length, 20), "old")
            for offset in (0, 7, 14)
        ] + [template]
        texts += [
            replace_words(template, rng.sample(range(length), length // 50))
            for _ in range(25)
        ]
        cluster = list(enumerate(texts + texts[-3:], len(rows)))
        for (doc_id, text), positions in zip(
            cluster, find_near_duplicate_positions(cluster).values(), strict=True
        ):
            prefix_length = rng.randrange(70)
            rows.append(
                (
                    doc_id,
                    " ".join([*(f"d{doc_id}w{i}" for i in range(prefix_length)), text]),
                )
            )
            expected[doc_id] = {prefix_length + pos for pos in positions}, range(
                prefix_length, prefix_length + length
            )
    result = remove_repeated_passages(
        documents(spark, rows), PassageDedupConfig(page_words=page_words)
    ).collect()
    assert len(result) == len(rows)
    for row in result:
        must_remove, may_remove = expected[row.doc_id]
        removed = {pos for start, end in row.spans for pos in range(start, end)}
        assert must_remove <= removed <= set(may_remove) and bool(removed) == bool(
            must_remove
        )
        assert all(source_id < row.doc_id for source_id in row.source_ids)


def test_boilerplate_in_unrelated_documents_yields_no_variant_search_candidates(
    spark, monkeypatch
):
    # Synthetic boilerplate surrounded by words unique to each document.
    boilerplate = " ".join(f"w{i}" for i in range(70))
    original_search = passage_dedup._search_variants
    excerpt_counts = []
    unique_words = [[f"d{doc_id}w{i}" for i in range(120)] for doc_id in range(30)]
    rows = [
        (doc_id, " ".join([*words[:60], boilerplate, *words[60:]]))
        for doc_id, words in enumerate(unique_words)
    ]

    def search_spy(variants_df, config):
        excerpt_counts.append(variants_df.count())
        return original_search(variants_df, config)

    monkeypatch.setattr(passage_dedup, "_search_variants", search_spy)
    result = remove_repeated_passages(documents(spark, rows)).select(
        "doc_id", "removed_words"
    )
    assert_same_rows(result, [(doc_id, 70 if doc_id else 0) for doc_id, _ in rows])
    assert excerpt_counts == [0]


def test_batched_comparison_respects_sequence_boundaries():
    shingles = np.tile(np.arange(120, dtype=np.uint64) << 8, 2)
    pairs = np.array([0, 60]), np.array([120, 180]), np.array([60, 60])
    ((full_match_starts, spans),) = passage_dedup._compare_sequences(
        PassageDedupConfig(), shingles, *pairs
    )
    assert full_match_starts.tolist() == [*range(15), *range(60, 75)]
    assert spans.tolist() == [[0, 0, 64], [1, 60, 124]]


def test_variant_search_uses_few_comparisons_per_cluster(spark, monkeypatch):
    # Synthetic word hashes: a template of 100 words, and 299 copies with one word changed in the middle.
    words = np.tile(np.arange(100, dtype=np.uint32), (300, 1))
    words[1:, 50] = np.arange(1001, 1300)
    base_row = {
        "group": 1,
        "variant": 0,
        "origin": 0,
        "centre": 20,
        "lead": 0,
        "held": [1],
        "asked": [1],
    }
    rows = [
        base_row
        | {"id": i, "words": words[i].tobytes(), "doubtful": b"\1" * 100 if i else None}
        for i in range(300)
    ]
    variants_df = spark.createDataFrame(pa.Table.from_pylist(rows))
    overlap_spy = Mock(wraps=shared_per_stretch)
    monkeypatch.setattr(passage_dedup, "shared_per_stretch", overlap_spy)
    monkeypatch.setattr(type(variants_df), "mapInArrow", lambda df, func, schema: func)
    search = passage_dedup._search_variants(variants_df, PassageDedupConfig())
    batches = pa.Table.from_pylist([row | {"tile": 7} for row in rows]).to_batches(64)
    actual = [row for batch in search(iter(batches)) for row in batch.to_pylist()]
    assert actual == [
        {"id": i, "variant": 0, "start": 0, "end": 100, "source": 0}
        for i in range(1, 300)
    ]
    assert overlap_spy.call_count < 30


def test_empty_input_returns_no_passages(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()
