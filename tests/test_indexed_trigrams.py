from dataclasses import replace

from firmario.plans.name_search import NameIndex
from firmario.plans.published_register import indexed_trigrams
from tests.support import plain_trigrams
from tests.test_similarity import make_legal_names_df


def test_counts_trigrams_of_every_row_without_aggregating_postings(spark, tmp_path):
    names = ["PADARIA SOL"] * 3 + ["OFICINA LUA", "---", "---"]
    index = replace(
        NameIndex.build(make_legal_names_df(spark, names), str(tmp_path)), postings=None
    )
    totals_df = indexed_trigrams(index).groupBy("target_field").sum("count")
    assert totals_df.collect() == [
        ("razao_social", sum(len(plain_trigrams(name)) for name in names))
    ]
