from collections import defaultdict

from firmario.plans import name_search
from firmario.plans.name_search import NameIndex, build_trigram_index
from tests.comparison import assert_same_rows
from tests.support import plain_trigrams, write_tables
from tests.traffic import count_shuffled_rows


def test_index_build_does_not_shuffle_individual_postings(spark, tmp_path):
    columns = (
        "'razao_social' AS target_field",
        "string(id) AS cnpj_basico",
        "concat('PADARIA SOL LTDA ', id) AS name",
    )
    n_shuffled = count_shuffled_rows(
        spark,
        lambda: NameIndex.build(
            spark.range(20_000).selectExpr(*columns), str(tmp_path)
        ),
    )
    assert 0 < n_shuffled < NameIndex.open(spark, str(tmp_path)).postings.count() / 3


def test_company_with_multiple_names_is_counted_once_per_term(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(name_search, "_NAMES_PER_TASK", 3)
    entries = [
        (str(n_names), f"LOJA {i}")
        for n_names in (1, 2, 3, 4, 300)
        for i in range(n_names)
    ]
    postings = defaultdict(list)
    for company_id, name in entries:
        for term in plain_trigrams(name):
            postings[term].append((company_id, len(plain_trigrams(name))))
    establishments = [
        {"cnpj_basico": company_id, "nome_fantasia": name}
        for company_id, name in entries * 2
    ]
    index_stats_df = build_trigram_index(
        spark,
        write_tables(
            spark, tmp_path, empresas=[], estabelecimentos=establishments, socios=[]
        ),
    )
    expected_stats = [
        (
            term,
            len(posting_list),
            len(dict(posting_list)),
            sum(n for _, n in posting_list),
        )
        for term, posting_list in postings.items()
    ]
    assert_same_rows(
        index_stats_df, [("nome_fantasia", *row) for row in expected_stats]
    )
