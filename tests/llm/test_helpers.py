import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from firmario.llm import shards
from firmario.llm.arrays import split_words, iter_text_blocks
from firmario.llm.lookups import store_exactly
from firmario.llm.shards import count_hashes, records, find_repeated_entries
from firmario.llm.tiles import assign_tiles, open_pairs
from firmario.operators.frames import literal_frame
from tests.comparison import assert_same_rows
from tests.llm.support import words_of


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.text("aAbÉé\0 \t\n 🙂", max_size=30), max_size=6))
def test_word_hashes_match_iff_words_are_equal(texts):
    words = split_words(pa.array(["left out", *texts], pa.string())[1:])
    expected = [words_of(text) for text in texts]
    assert [stop - start for start, stop in pairwise(words.bounds)] == list(
        map(len, expected)
    )
    flat_words = sum(expected, [])
    hashes = words.hashes.tolist()
    assert len(set(zip(flat_words, hashes))) == len(set(flat_words)) == len(set(hashes))


def test_text_blocks_contain_each_row_once():
    texts = ["a" * size for size in (0, 3, 50, 0, 4, 4, 4)]
    blocks = [
        block["text"].to_pylist()
        for block in iter_text_blocks([pa.record_batch({"text": texts})], 8)
    ]
    assert sum(blocks, []) == texts
    assert all(sum(map(len, block[:-1])) <= 8 for block in blocks)


def test_hash_counts_match_group_by_after_multi_stage_shuffle(spark, monkeypatch):
    def extract_hashes(batches):
        return (batch[0].to_numpy().view(np.uint64) for batch in batches)

    monkeypatch.setattr(shards, "MAX_PARCELS", 3)
    df = spark.range(0, 5000, numPartitions=5).select(
        F.xxhash64(F.floor(F.sqrt("id"))).alias("hash")
    )
    stored = [
        np.frombuffer(row.data, np.int64)
        for row in count_hashes(df, extract_hashes, 20, store_exactly).collect()
    ]
    assert_same_rows(
        [pair for data in stored for pair in data.reshape(2, -1).T.tolist()],
        df.groupBy("hash").count(),
    )


@pytest.mark.parametrize("max_parcels", [2, 1024])
def test_repeated_entries_report_count_and_first_owner_under_skew(
    spark, as_if_large, monkeypatch, max_parcels
):
    monkeypatch.setattr(shards, "MAX_PARCELS", max_parcels)
    rng = random.Random(1)
    hashes = [rng.getrandbits(64) - 2**63 for _ in range(300)]
    rows = [
        (hashes[0] if i % 3 == 0 else rng.choice(hashes), rng.randrange(-99, 99))
        for i in range(900)
    ]
    dtype = np.dtype([("hash", "u8"), ("owner", "i4")])

    def extract_entries(batches):
        return (
            records(dtype, hash=batch[0].to_numpy(), owner=batch[1].to_numpy())
            for batch in batches
        )

    df = literal_frame(spark, rows, "hash BIGINT, owner INT").repartition(4)
    owners = defaultdict(list)
    for hash_value, owner in rows:
        owners[hash_value].append(owner)
    expected = [
        (hash_value, owner, len(owners[hash_value]), min(owners[hash_value]))
        for hash_value, owner in rows
    ]
    assert_same_rows(
        find_repeated_entries(df, extract_entries, dtype, 7, ["owner"]),
        [row for row in expected if row[2] > 1],
    )


def test_repeated_entries_skip_only_hashes_not_requested_by_later_entries(spark):
    skipped_rows = [(1, 0, 0), (1, 1, 0), (2, 0, 1), (2, 1, 0), (3, 0, 1)]
    pair_rows = [(4, 0, 0), (4, 1, 1)]
    hot_key_rows = [(5, owner, int(owner == 199)) for owner in range(200)]
    dtype = np.dtype([("hash", "u8"), ("owner", "i4"), ("asks", "i1")])

    def extract_entries(batches):
        return (
            records(dtype, **{name: batch[name].to_numpy() for name in dtype.names})
            for batch in batches
        )

    df = literal_frame(
        spark,
        skipped_rows + pair_rows + hot_key_rows,
        "hash BIGINT, owner INT, asks INT",
    ).repartition(2)
    expected = [
        (*row, len(rows), 0) for rows in (pair_rows, hot_key_rows) for row in rows
    ]
    assert_same_rows(
        find_repeated_entries(
            df, extract_entries, dtype, 3, ["owner"], wanted_by="asks"
        ),
        expected,
    )


def test_tiles_cover_each_candidate_pair_once_and_scale_linearly_with_largest_part(
    spark,
):
    rows = [(1, node, 0 if node < 400 else node // 2) for node in range(430)]
    rows += [(2, 1, 0), (2, 2, 0), (3, 1, 0), (3, 429, 214)]
    tiles = defaultdict(list)
    for member in assign_tiles(
        literal_frame(spark, rows, "group LONG, node LONG, part LONG"), F.lit(1), 10
    ).collect():
        tiles[member.tile].append((member.group, member.node, member.part, member.side))
    pair_counts = Counter()
    for members in tiles.values():
        group, node, part, side = np.array(members).T
        left, right, mask = open_pairs(side, part)
        pair_counts.update(
            (group[0], *sorted([node[left[i]], node[right[j]]]))
            for i, j in zip(*np.nonzero(mask))
        )
    assert pair_counts == Counter(
        (a[0], a[1], b[1])
        for a, b in combinations(rows, 2)
        if a[0] == b[0] and a[2] != b[2]
    )
    assert max(map(len, tiles.values())) < 45 and sum(
        map(len, tiles.values())
    ) < 6 * len(rows)
