import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from firmario.operators.frames import literal_frame
from firmario.plans.incremental import DocumentStore, EstablishmentStore, TradeNameIndex
from firmario.sources.keyed_table import KeyedTable
from tests.comparison import assert_same_rows
from tests.support import plain_trigrams, make_register_df


def make_establishment(branch_number, trade_name, snapshot=None, delivery_id=None):
    key = {"cnpj_basico": "1", "cnpj_ordem": branch_number, "cnpj_dv": "00"}
    return key | {
        "nome_fantasia": trade_name,
        "snapshot": snapshot,
        "delivery_id": delivery_id,
    }


def make_establishments_df(spark, *establishments):
    return make_register_df(spark, "estabelecimentos", establishments)


def deliveries(spark, *establishments):
    return make_register_df(spark, "estabelecimentos_monthly", establishments)


@pytest.mark.parametrize(
    "n_bystanders, written", [(0, "00000005-full"), (20_000, "00000005-merged")]
)
def test_upserts_and_deletes_persist_across_reopen_and_compaction(
    spark, tmp_path, n_bystanders, written
):
    expected = {8: 0, 9: 0} | {-key: key for key in range(1, n_bystanders)}
    KeyedTable(spark, str(tmp_path), ["k"]).upsert(
        literal_frame(spark, expected.items(), "k INT, v INT")
    )
    for step in range(4):
        changes = [
            (step % 2, step, False),
            (step + 10, step, False),
            (step + 8, None, True),
        ]
        table = KeyedTable(spark, str(tmp_path), ["k"], max_changes=3)
        table.upsert(literal_frame(spark, changes, "k INT, v INT, _removed BOOLEAN"))
        expected |= {step % 2: step, step + 10: step}
        del expected[step + 8]
        assert_same_rows(table.read(), expected.items())
    assert (tmp_path / written).exists()
    assert len(table.superseded_folders()) == (3 if n_bystanders else 4)


def test_failed_write_preserves_previous_table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.replace(spark.range(2))
    with pytest.raises(PySparkException):
        table.replace(spark.range(9).filter(F.isnull(F.assert_true(F.col("id") < 8))))
    assert_same_rows(KeyedTable(spark, str(tmp_path), ["id"]).read(), spark.range(2))
    table.upsert(spark.range(3))
    assert_same_rows(table.read(), spark.range(3))


def test_late_and_replayed_batches_do_not_overwrite_newer_records(spark, tmp_path):
    store = EstablishmentStore(spark, str(tmp_path))
    store.start(
        make_establishments_df(
            spark,
            make_establishment("1", "OLD"),
            make_establishment("2", "A"),
            make_establishment("2", "B"),
            make_establishment("2", None),
            make_establishment(None, "NO KEY"),
        )
    )
    newer_df = deliveries(
        spark,
        make_establishment("1", None, "2026-02", 5),
        make_establishment("3", "NEW", "2026-01", 2),
    )
    late_df = deliveries(
        spark,
        make_establishment("1", "LATE", "2026-01", 9),
        make_establishment("3", "CORRECTED", "2026-01", 3),
    )
    for batch_df in (newer_df, late_df, newer_df):
        store.merge(batch_df)
    expected = [
        ("1", None, "updated", 5),
        ("2", "B", "kept", None),
        ("3", "CORRECTED", "inserted", 3),
    ]
    assert_same_rows(
        store.table.read().select(
            "cnpj_ordem", "nome_fantasia", "origin", "delivery_id"
        ),
        expected,
    )


def test_split_document_update_removes_stale_parts_and_is_idempotent(spark, tmp_path):
    store = DocumentStore(spark, str(tmp_path), elements_per_part=3)
    companies_df = make_register_df(
        spark, "empresas", [{"cnpj_basico": "1"}, {"cnpj_basico": "untouched"}]
    )
    store.start(
        companies_df,
        make_establishments_df(
            spark,
            make_establishment("2", "STAYS"),
            *[make_establishment("1", name) for name in "ABCDEFGH"],
        ),
    )
    assert store.table.read().count() == 4
    batch_df = deliveries(
        spark,
        make_establishment("1", "A", "2026-01", 1),
        make_establishment("1", "X", "2026-01", 2) | {"cnpj_basico": "orphan"},
    )
    assert store.apply(batch_df).collect() == [("1", 9)]
    assert store.apply(batch_df).isEmpty()
    stored_df = store.table.read().select("_id", "estabelecimentos.nome_fantasia")
    assert_same_rows(stored_df, [("1", ["A", "STAYS"]), ("untouched", [])])


def test_incremental_index_update_matches_full_rebuild(spark, tmp_path):
    index = TradeNameIndex(spark, str(tmp_path))
    index.start(
        make_establishments_df(
            spark,
            make_establishment("1", "SOL"),
            make_establishment("1", "SOLAR"),
            make_establishment("2", "LUA"),
            make_establishment("3", "MAR"),
            make_establishment("4", "RIO"),
        )
    )
    new_names = {"1": "SOLO", "2": "lua", "3": None, "5": "NOVA"}
    changes_df = index.apply(
        deliveries(
            spark,
            *[
                make_establishment(branch_number, name, "2026-01", 1)
                for branch_number, name in new_names.items()
            ],
        )
    )
    assert {row.cnpj_ordem for row in changes_df.collect()} == {"1", "3", "5"}
    expected = [
        (branch_number, term)
        for branch_number, name in (new_names | {"4": "RIO"}).items()
        for term in plain_trigrams(name)
    ]
    assert_same_rows(index.table.read().select("cnpj_ordem", "term"), expected)


def test_stale_batch_does_not_change_documents_or_postings(spark, tmp_path):
    document_store = DocumentStore(spark, str(tmp_path / "documents"))
    index = TradeNameIndex(spark, str(tmp_path / "index"))
    document_store.start(
        make_register_df(spark, "empresas", [{"cnpj_basico": "1"}]),
        make_establishments_df(spark, make_establishment("1", "OLD")),
    )
    index.start(make_establishments_df(spark, make_establishment("1", "OLD")))
    for store in (document_store, index):
        assert not store.apply(
            deliveries(spark, make_establishment("1", "NEW", "2026-02", 1))
        ).isEmpty()
        assert store.apply(
            deliveries(spark, make_establishment("1", "LATE", "2026-01", 2))
        ).isEmpty()
