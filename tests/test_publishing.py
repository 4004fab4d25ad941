import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from firmario.plans import collection, published_register
from firmario.plans.collection import (
    DocumentCollection,
    StandardSearches,
    publish_document_collection,
)
from firmario.plans.company_store import (
    SORT_COLUMNS,
    open_company_store,
    write_company_store,
)
from firmario.plans.exports import export_register_to_database
from firmario.plans.published_register import (
    PublishedRegister,
    publish_relational_register,
)
from tests.comparison import assert_same_rows
from tests.support import (
    plain_trigrams,
    get_query_plan,
    settings,
    stop,
    write_files,
    write_tables,
)

GYM_NAME = "ACADEMIA SMART FIT LTDA"


@pytest.fixture(scope="module")
def faulty_dir(spark, tmp_path_factory):
    """Write a synthetic register with one example of each data quality issue."""
    companies = [
        ("1", GYM_NAME),
        ("1", GYM_NAME),
        ("2", "A"),
        ("2", "B"),
        (None, "C"),
        ("123456789", "D"),
    ]
    companies += [("3", "É🙂"), ("3 ", "")]
    establishments = [
        ("1", "0001", "SOL", "SP   "),
        ("1", "0002", "SOL", None),
        ("1", "0003", None, "SPX"),
    ]
    establishments += [("2", "0001", "", "")]
    establishment_columns = ["cnpj_basico", "cnpj_ordem", "nome_fantasia", "uf"]
    partners = [
        ("b", 1, "ANA", "1"),
        ("a", 2, "ANA", "1"),
        ("a", 1, "LONG", "123456789"),
        ("a", 3, "BIA", None),
    ]
    return write_tables(
        spark,
        tmp_path_factory.mktemp("faulty"),
        empresas=[
            {"cnpj_basico": company_id, "razao_social": name}
            for company_id, name in companies
        ],
        estabelecimentos=[
            dict(zip(establishment_columns, establishment), cnpj_dv="0")
            for establishment in establishments
        ],
        socios=[
            dict(
                zip(["source_file", "source_row", "nome_do_socio", "cnpj_basico"], row)
            )
            for row in partners
        ],
        simples=[{"cnpj_basico": "1", "opcao_pelo_simples": "S"}],
        code_lists=[{"list_name": "cnaes", "codigo": "01", "descricao": "Farming"}],
    )


def test_interrupted_load_preserves_published_register(
    spark, faulty_dir, tmp_path, monkeypatch
):
    report = publish_relational_register(spark, faulty_dir, str(tmp_path)).collect()
    expected = {
        "loaded": {
            "empresas": 3,
            "estabelecimentos": 3,
            "socios": 3,
            "simples": 1,
            "cnaes": 1,
        },
        "quarantined": {"empresas": 5, "estabelecimentos": 1, "socios": 1},
        "indexed": {
            "razao_social": len(plain_trigrams(GYM_NAME)) + 2,
            "nome_fantasia": 8,
            "nome": 12,
        },
        "search": {"ACADEMIA SMART FIT": 2},
    }
    assert len(report) == 24
    for stage, counts in expected.items():
        assert {
            row.item: row.n for row in report if row.stage == stage and row.n
        } == counts
    assert spark.read.parquet(str(tmp_path / "best_contacts.parquet")).count() == 2

    monkeypatch.setattr(published_register, "_store_table", stop)
    with pytest.raises(InterruptedError):
        publish_relational_register(spark, faulty_dir, str(tmp_path))
    register = PublishedRegister(spark.newSession(), str(tmp_path))
    register.attach("only_from_its_folder")
    partners_df = register.spark.sql("SELECT id, nome FROM only_from_its_folder.socios")
    assert_same_rows(partners_df, [(1, "ANA"), (2, "BIA"), (3, "ANA")])
    expected_reasons = [
        ("duplicate",),
        ("conflict",),
        ("conflict",),
        ("null_key",),
        ("too_long",),
    ]
    assert_same_rows(
        register.quarantines["empresas"].select("reason"), expected_reasons
    )
    assert register.statistics.count() == 68


def test_interrupted_load_preserves_published_collection(
    spark, faulty_dir, tmp_path, monkeypatch
):
    assert publish_document_collection(spark, faulty_dir, str(tmp_path)).collect() == [
        ("simples", "1", GYM_NAME, 3, 2, "")
    ]
    monkeypatch.setattr(collection, "index_documents", stop)
    with pytest.raises(InterruptedError):
        DocumentCollection.load(
            spark,
            write_files(tmp_path / "next", {"lines": b'{"_id":"9"}'}),
            str(tmp_path),
        )
    reopened = DocumentCollection.open(spark.newSession(), str(tmp_path))
    assert_same_rows(
        reopened.answer(StandardSearches(word="Academias")),
        [("word", "1"), ("simples", "1")],
    )


def test_stored_tables_join_without_shuffle_and_are_clustered_by_municipality(
    spark, tmp_path, as_if_large
):
    df = spark.range(200_000).selectExpr(
        "string(id) AS cnpj_basico", "string(id % 100) AS municipio"
    )
    with settings(spark, {"parquet.block.size": "16384"}):
        write_company_store(spark, dict.fromkeys(SORT_COLUMNS, df), str(tmp_path))
    companies_df, establishments_df, partners_df = open_company_store(
        spark, str(tmp_path)
    ).values()
    joined_df = companies_df.join(establishments_df, "cnpj_basico").join(
        partners_df, "cnpj_basico"
    )
    assert "Exchange" not in get_query_plan(joined_df) and joined_df.count() == 200_000
    assert "EqualTo(municipio,42)" in get_query_plan(
        establishments_df.filter(F.col("municipio") == "42")
    )
    footers = map(
        pq.read_metadata, tmp_path.glob("*/estabelecimentos.parquet/*.parquet")
    )
    row_group_stats = [
        footer.row_group(i).column(1).statistics
        for footer in footers
        for i in range(footer.num_row_groups)
    ]
    assert (
        sum(
            stats.num_values
            for stats in row_group_stats
            if stats.min <= "42" <= stats.max
        )
        < 30_000
    )
