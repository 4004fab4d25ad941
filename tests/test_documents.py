from collections import Counter
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException

from firmario.operators.nesting import (
    DocumentTooLarge,
    find_all,
    find_any,
    find_field,
    find_regex,
)
from firmario.plans import documents
from firmario.plans.documents import (
    build_company_documents,
    build_documents,
    document_collection_stats,
    export_company_documents,
    flatten_document_establishments,
    load_company_documents,
    load_exported_documents,
)
from firmario.register import REGISTER
from firmario.sources.json_lines import write_jsonl
from firmario.workspace import materialize
from tests.comparison import assert_same_rows
from tests.support import read_rows, make_register_df, write_files, write_tables


def build(spark, elements_per_part=None, **rows_by_table):
    tables = {
        name: make_register_df(spark, name, rows_by_table.get(name, []))
        for name in REGISTER.tables
    }
    return materialize(build_documents(tables, elements_per_part=elements_per_part))


def ids(docs_df):
    return {row["_id"] for row in docs_df.collect()}


def test_document_nests_all_company_data(spark):
    company = {"cnpj_basico": "00000042"}
    establishment = {
        "cnpj_ordem": "0001",
        "cnpj_dv": "07",
        "identificador_matriz_filial": "1",
        "situacao_cadastral": "02",
    }
    location = {"uf": "SP", "municipio": "7107", "cnae_fiscal_principal": "unknown"}
    details = {
        "razao_social": "SOL",
        "natureza_juridica": "2062",
        "capital_social": "010,50",
        "porte_da_empresa": "01",
    }
    docs_df = build(
        spark,
        empresas=[company | details, company, {"cnpj_basico": "childless"}, {}],
        estabelecimentos=[
            company | establishment | location,
            {"cnpj_basico": "orphan"},
        ],
        socios=[
            company | {"nome_do_socio": name, "identificador_de_socio": "2"}
            for name in "BAA"
        ],
        simples=[company | {"opcao_pelo_simples": "S"}] * 2,
        natureza=[{"codigo": "2062", "descricao": "Limitada"}] * 2,
        municipios=[{"codigo": "7107", "descricao": "VILA"}],
    )
    full_doc, childless_doc = (
        row.asDict(recursive=True) for row in docs_df.orderBy("_id").collect()
    )
    assert (
        childless_doc["estabelecimentos"],
        childless_doc["socios"],
        childless_doc["simples"],
    ) == ([], [], None)
    assert full_doc == {
        "_id": "00000042",
        "cnpj_basico": "00000042",
        "razao_social": "SOL",
        "natureza_juridica": {"codigo": "2062", "descricao": "Limitada"},
        "capital_social": Decimal("10.50"),
        "porte": {"codigo": "01", "descricao": "Micro Empresa"},
        "estabelecimentos": [
            {
                "cnpj": "00000042000107",
                "cnpj_formatado": "00.000.042/0001-07",
                "matriz": True,
                "nome_fantasia": None,
                "situacao_cadastral": {"codigo": "02", "descricao": "Ativa"},
                "endereco": {
                    "uf": "SP",
                    "municipio": {"codigo": "7107", "nome": "VILA"},
                },
                "contato": {"email": None},
                "cnae_principal": {"codigo": "unknown", "descricao": None},
            }
        ],
        "socios": [
            {"nome": name, "tipo": {"codigo": "2", "descricao": "Pessoa Física"}}
            for name in "AAB"
        ],
        "simples": {"optante_simples": True, "optante_mei": None},
    }
    assert ids(find_field(docs_df, "simples.optante_simples", True)) == {"00000042"}
    assert ids(find_regex(docs_df, "socios.nome", "B")) == {"00000042"}


def test_split_document_is_loaded_and_searched_as_one(spark, tmp_path, as_if_large):
    branches = [
        {"uf": "RJ", "situacao_cadastral": "04", "nome_fantasia": str(i)}
        for i in range(198)
    ]
    branches += [
        {"uf": "SP", "situacao_cadastral": "08"},
        {"uf": "RJ", "situacao_cadastral": "02"},
    ]
    companies = [{"cnpj_basico": "chain"}, {"cnpj_basico": "single"}]
    establishments = [companies[0] | branch for branch in branches] + [
        companies[1] | {"uf": "SP", "situacao_cadastral": "02"}
    ]
    source_df = build(
        spark, elements_per_part=10, empresas=companies, estabelecimentos=establishments
    )
    write_jsonl(source_df, str(tmp_path / "export"))
    docs_df = load_exported_documents(
        spark, str(tmp_path / "export"), str(tmp_path / "collection"), in_parts=True
    )
    assert_same_rows(docs_df, source_df)

    part_sizes = [
        len(row.estabelecimentos) for row in docs_df.filter("_id = 'chain'").collect()
    ]
    assert len(part_sizes) == 20 and sum(part_sizes) == 200 and max(part_sizes) < 30
    filters = {
        "estabelecimentos.endereco.uf": "SP",
        "estabelecimentos.situacao_cadastral.codigo": "02",
    }
    assert ids(find_all(docs_df, filters)) == {"chain", "single"}
    assert ids(find_all(docs_df, filters, same_element=True)) == {"single"}
    assert (
        find_any(docs_df, "estabelecimentos.situacao_cadastral.codigo", "08").count()
        == 20
    )


def test_large_document_round_trips_unsplit_or_raises_over_limit(
    spark, tmp_path, monkeypatch
):
    company = {"cnpj_basico": "chain"}
    establishments = [
        company | {"cnpj_ordem": str(i), "cnpj_dv": "00"} for i in range(20_001)
    ]
    data_dir = write_tables(
        spark,
        tmp_path,
        empresas=[company],
        estabelecimentos=establishments,
        socios=[],
        simples=[],
        code_lists=[],
    )
    assert export_company_documents(spark, data_dir, str(tmp_path)).collect() == [
        ("chain", None, None, 20_001, 0)
    ]
    lines_df = spark.read.text(str(tmp_path / "empresas.jsonl")).selectExpr(
        "1L AS line_id", "value AS line"
    )
    lines_df.write.parquet(str(tmp_path / "company_lines.parquet"))
    assert (
        load_company_documents(spark, data_dir, str(tmp_path / "loaded"))
        .first()
        .n_estabelecimentos
        == 20_001
    )
    for folder in (data_dir, str(tmp_path / "loaded")):
        assert (
            flatten_document_establishments(spark, folder)
            .select("cnpj")
            .distinct()
            .count()
            == 20_001
        )
    monkeypatch.setattr(documents, "MAX_ELEMENTS", 20_000)
    with pytest.raises(DocumentTooLarge, match="chain"):
        build_company_documents(spark, data_dir)


def test_loads_labels_from_file(spark, tiny_dir, tmp_path):
    (tmp_path / "labels.yaml").write_text("situacao_cadastral:\n  08: Closed\n")
    docs_df = build_company_documents(spark, tiny_dir, str(tmp_path / "labels.yaml"))
    statuses_df = docs_df.selectExpr("inline(estabelecimentos.situacao_cadastral)")
    assert statuses_df.dropna().distinct().collect() == [("08", "Closed")]


def test_documents_contain_each_child_row_exactly_once(spark, dirty_dir):
    company_ids = {row["cnpj_basico"] for row in read_rows(dirty_dir, "empresas")} - {
        None
    }
    establishments, partners = (
        read_rows(dirty_dir, table) for table in ("estabelecimentos", "socios")
    )
    names = [
        (row["cnpj_basico"], row["nome_fantasia"])
        for row in establishments
        if row["cnpj_basico"] in company_ids
    ]
    docs_df = build_company_documents(spark, dirty_dir)
    assert_same_rows(
        docs_df.selectExpr("_id", "explode(estabelecimentos.nome_fantasia)"), names
    )
    n_establishments, n_partners = (
        Counter(row["cnpj_basico"] for row in rows)
        for rows in (establishments, partners)
    )
    exported_df = export_company_documents(spark, dirty_dir).select(
        "_id", "n_estabelecimentos", "n_socios"
    )
    assert_same_rows(
        exported_df,
        [(key, n_establishments[key], n_partners[key]) for key in company_ids],
    )


def test_load_reports_status_per_line_and_quarantines_rejects(spark, tmp_path):
    # Synthetic input lines, mostly invalid, mapped to their expected load status.
    statuses = {
        '{"_id":"1","socios":[{"nome":"A"}': "malformed",
        ' {"socios":null,"extra":[1],"_id":"1"} ': "loaded",
        '{"_id":"\\u0031"}': "duplicate",
        '{"_id":"2","capital_social":"much","socios":7}': "loaded",
        '{"_id":null}': "no_id",
        "{}": "no_id",
        "": "blank",
        "   ": "blank",
        '{"_id":"3"} and more': "malformed",
        '{"_id":"3"}{"_id":"4"}': "malformed",
        '{"_id":"3"},{"_id":"4"}': "malformed",
        '{"_id":"3","socios":[{"nome":tru}]}': "malformed",
        '{"_id":"3","razao_social":"raw\ttab"}': "malformed",
        '[{"_id":"3"}]': "malformed",
        "{'_id':'3'}": "malformed",
        "null": "malformed",
        "7": "malformed",
        '{"_id":"3"}],"x":[1': "malformed",
        '{"_id":"3"}],"_end":true} junk': "malformed",
        '{"_id":"3"},{"_mark":1}]} junk': "malformed",
        '{}],"_values":[{"_mark":1},{"_id":"3"}': "malformed",
    }
    lines = [
        {"line_id": line_id, "line": line} for line_id, line in enumerate(statuses)
    ]
    audit_df = load_company_documents(
        spark, write_tables(spark, tmp_path, company_lines=lines), str(tmp_path / "out")
    )
    assert dict(audit_df.select("line_id", "status").collect()) == dict(
        enumerate(statuses.values())
    )
    assert ids(spark.read.parquet(str(tmp_path / "out" / "documents.parquet"))) == {
        "1",
        "2",
    }
    quarantine_df = spark.read.parquet(
        str(tmp_path / "out" / "quarantine.parquet")
    ).select("line", "status")
    assert_same_rows(
        quarantine_df,
        [entry for entry in statuses.items() if entry[1] not in ("loaded", "blank")],
    )


def test_load_deduplicates_by_file_order_and_preserves_output_on_missing_export(
    spark, tmp_path
):
    files = {
        "a.jsonl": b'{"_id":"1","razao_social":"A"}',
        "b.jsonl": b'{"_id":"1","razao_social":"LATER AND LONGER"}',
    }
    docs_df = load_exported_documents(
        spark, write_files(tmp_path / "export", files), str(tmp_path / "out")
    )
    with pytest.raises(AnalysisException):
        load_exported_documents(spark, str(tmp_path / "missing"), str(tmp_path / "out"))
    assert docs_df.select("razao_social").collect() == [("A",)]


def test_collection_stats_handles_empty_collection(spark, tmp_path):
    data_dir = write_tables(spark, tmp_path, company_lines=[])
    assert document_collection_stats(spark, data_dir).collect() == [
        (0, 0, None, None, 0, 0)
    ]
