import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from firmario.functions.sql import register_sql_functions
from firmario.layout import Dialect
from firmario.operators.frames import literal_frame
from firmario.operators.search import fuzzy_filter
from firmario.plans.exports import (
    export_to_relational_database,
    write_clustered_establishments,
)
from firmario.register import read_table
from firmario.sources.tables import write_csv, write_parquet
from tests.comparison import assert_same_rows
from tests.support import get_query_plan, write_tables


@pytest.fixture
def database_url():
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


def test_table_stays_readable_until_overwrite_completes(spark, tmp_path):
    path = str(tmp_path / "table")
    write_parquet(spark.range(2), path)
    with pytest.raises(PySparkException):
        write_parquet(spark.range(9).filter("assert_true(id < 8) IS NULL"), path)
    assert_same_rows(
        write_parquet(spark.read.parquet(path).selectExpr("id + 1 AS id"), path),
        [(1,), (2,)],
    )


def test_sql_similarity_function_matches_fuzzy_filter(spark, dirty_dir):
    register_sql_functions(spark)
    companies_df = read_table(spark, dirty_dir, "empresas").select("razao_social")
    matches_df = spark.sql(
        """
        SELECT razao_social, similarity(razao_social, :text) AS score FROM {companies}
        WHERE similarity(razao_social, :text) >= 0.3 ORDER BY score DESC
        """,
        args={"text": "Restaurante Ltda"},
        companies=companies_df,
    )
    assert not matches_df.isEmpty()
    assert_same_rows(
        matches_df, fuzzy_filter(companies_df, "razao_social", "Restaurante Ltda")
    )
    assert spark.sql(
        "SELECT similarity('-', '?'), similarity(NULL, 'a')"
    ).collect() == [(0.0, None)]


def test_csv_round_trip_preserves_encodable_values(spark, tmp_path):
    values = [
        None,
        "",
        " a ",
        '"',
        '""',
        "a\\",
        '\\"',
        "a;b",
        "a\nb",
        "a\r\nb",
        "\r",
        "#x",
        "NA",
        "NULL",
        "007",
        "ç",
    ]
    df = literal_frame(
        spark, [(value, value) for value in [*values, "🏪→"]], "a STRING, b STRING"
    )
    assert_same_rows(
        write_csv(df, str(tmp_path), Dialect()),
        [(value, value) for value in [*values, "??"]],
    )


def test_database_export_overwrites_table_and_rejects_overlong_rows(
    spark, tmp_path, database_url
):
    tax_regimes = [
        {"cnpj_basico": "00000001", "opcao_pelo_simples": "S  "},
        {"cnpj_basico": "9", "opcao_pelo_mei": "SIM"},
    ]
    data_dir = write_tables(spark, tmp_path, simples=tax_regimes)
    rejected_dir = str(tmp_path / "left out")
    for _ in range(2):
        loaded_df = export_to_relational_database(
            spark, data_dir, url=database_url, output=rejected_dir
        )
        assert loaded_df.collect() == [("00000001", "S", None, None, None, None, None)]
    assert spark.read.parquet(f"{rejected_dir}/left_out.parquet").collect() == [
        ("9", "opcao_mei", 3, 1)
    ]


def test_clustered_files_are_sorted_and_partitioned_by_state(
    spark, dirty_dir, tmp_path
):
    write_clustered_establishments(spark, dirty_dir, str(tmp_path))
    table_path = tmp_path / "estabelecimentos_by_state.parquet"
    files = list(table_path.glob("uf=*/*.parquet"))
    assert len(files) > 10
    for file in files:
        rows = (
            pq.ParquetFile(file)
            .read(["situacao_cadastral", "cnae_fiscal_principal", "cnpj_basico"])
            .to_pylist()
        )
        sort_keys = [
            [(value is not None, value) for value in row.values()] for row in rows
        ]
        assert sort_keys == sorted(sort_keys)
    assert "PartitionFilters: [isnotnull(uf" in get_query_plan(
        spark.read.parquet(str(table_path)).filter("uf = 'SP'")
    )
