import hashlib
from collections import defaultdict
from dataclasses import replace

import duckdb
import numpy as np
import pytest

from firmario.llm import exact_dedup
from firmario.llm.exact_dedup import (
    Snapshot,
    drop_exact_duplicates,
    find_exact_duplicates,
    match_batch,
)
from firmario.llm.fuse_filter import build_filter, may_contain
from firmario.llm.queries import equivalent_sql, exact_duplicates
from tests.comparison import assert_same_rows
from tests.llm.support import documents, ascii_lower, make_edge_case_rows, generate_text


def make_corpus():
    rows = [
        (i, "Hot copy" if i % 3 == 0 else generate_text(i % 170, 6))
        for i in range(-20, 400)
    ]
    return rows + make_edge_case_rows() + [(None, "hot COPY"), (-99, "same  words")]


@pytest.mark.parametrize("n_keys", [0, 1, 2, 3, 50, 300_000])
def test_filter_has_no_false_negatives_and_few_false_positives(n_keys):
    keys, absent_keys = np.split(
        np.random.default_rng(n_keys).integers(0, 2**64, n_keys + 100_000, np.uint64),
        [n_keys],
    )
    data = build_filter(np.concatenate([keys, keys[:2]]))
    assert may_contain(data, keys).all()
    assert may_contain(data, absent_keys).mean() < 0.005
    assert len(data) < 1.2 * n_keys + 200


def test_keeps_max_id_per_text(spark, as_if_large):
    rows = make_corpus()
    ids_by_text = defaultdict(list)
    for doc_id, text, *_ in rows:
        ids_by_text[ascii_lower(text)].append(doc_id)
    canonical_ids = {
        text: max(ids, key=lambda i: (i is not None, i or 0))
        for text, ids in ids_by_text.items()
    }
    expected = [
        (
            doc_id,
            canonical_ids[text],
            len(ids),
            doc_id == canonical_ids[text],
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in ids_by_text.items()
        for doc_id in ids
    ]
    docs_df = documents(spark, rows)
    assert_same_rows(find_exact_duplicates(docs_df, digests_per_bucket=20), expected)
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(
        [(ascii_lower(row.text), row.doc_id) for row in deduped_df.collect()],
        canonical_ids.items(),
    )


def test_matches_batch_against_saved_snapshots(spark, tmp_path):
    january_df = documents(spark, [(1, "old"), (2, "OLD")])
    february_df = documents(spark, [(3, "newer")])
    Snapshot.seal(january_df).save(str(tmp_path))
    snapshots = [Snapshot.load(january_df, str(tmp_path)), Snapshot.seal(february_df)]
    batch_df = documents(
        spark, [(7, "Old"), (8, "newer"), (9, "fresh"), (10, "FRESH"), (2, "OLD")]
    )
    expected = [
        (7, 2, False),
        (8, 3, False),
        (9, 10, False),
        (10, 10, True),
        (2, 2, False),
    ]
    assert_same_rows(match_batch(batch_df, snapshots), expected)
    with pytest.raises(FileNotFoundError):
        Snapshot.load(january_df, str(tmp_path / "missing"))


def test_duplicate_requires_filter_hit_and_equal_bytes(spark, monkeypatch):
    batch_df = documents(spark, [(5, "text")])
    snapshot = Snapshot.seal(documents(spark, [(1, "text")]))
    assert match_batch(
        batch_df, [replace(snapshot, filters=snapshot.filters.limit(0))]
    ).collect() == [(5, 5, True)]
    monkeypatch.setattr(
        exact_dedup,
        "_sha256",
        lambda texts: texts.is_valid().cast("string").cast("binary"),
    )
    colliding_snapshot = Snapshot.seal(
        documents(spark, [(1, "another text with the same digest")])
    )
    assert match_batch(batch_df, [colliding_snapshot]).collect() == [(5, 5, True)]


def test_query_matches_equivalent_sql(spark, data_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
    assert_same_rows(
        exact_duplicates(spark, data_dir),
        connection.sql(equivalent_sql("exact_duplicates")).fetchall(),
    )


def test_empty_input_has_no_duplicates(spark):
    assert find_exact_duplicates(documents(spark, [])).isEmpty()
