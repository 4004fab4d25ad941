from collections import Counter

import corpus_pipeline
from firmario.workspace import materialize
from tests.llm.support import (
    documents,
    replace_words,
    make_edge_case_rows,
    generate_text,
)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    rows = [
        (i, generate_text(i, 200, lang), lang, f"s{i % 3}")
        for i, lang in enumerate(["en", "fr"] * 30)
    ]
    rows += [
        (100, rows[0][1].upper(), "en", "s0"),
        (101, replace_words(rows[2][1], [50]), "en", "s1"),
        *make_edge_case_rows(),
    ]
    docs = documents(spark, rows)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    expected_dtypes, id_counts = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, str(tmp_path)))
        assert docs.dtypes == expected_dtypes
        id_counts[name] = Counter(row.doc_id for row in docs.select("doc_id").collect())

    assert id_counts["language_id"].keys() >= {*range(60), 100, 101}
    assert not id_counts["language_id"].keys() & set(range(9000, 9004))
    assert id_counts["language_id"][9050] == 2 and id_counts["exact_dedup"][9050] == 1
    assert 0 not in id_counts["exact_dedup"] and id_counts["exact_dedup"].keys() >= {
        *range(1, 60),
        100,
        101,
    }
    assert id_counts["exact_dedup"] - id_counts["near_dedup"] == {101: 1}
    assert (
        id_counts["mix_sources"].keys() <= id_counts["near_dedup"].keys()
        and 2 in id_counts["mix_sources"].values()
    )
    chunks_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        Counter(row.doc_id for row in chunks_df.filter("piece = 0").collect())
        == id_counts["mix_sources"]
    )


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
