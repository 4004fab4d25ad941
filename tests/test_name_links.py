from firmario.operators.frames import literal_frame
from firmario.operators.similarity_join import similarity_join
from firmario.plans.matching import link_requests_by_name
from tests.comparison import assert_same_rows
from tests.support import get_query_plan


def test_similarity_join_includes_passthrough_columns(spark):
    queries_df = literal_frame(spark, [("padaria sol",)] * 2, "asked STRING")
    names_df = literal_frame(
        spark,
        [("PADARIA SOL", n) for n in (1, 1, 2, None)] + [("LUA", 3)],
        "name STRING, n INT",
    )
    joined_df = similarity_join(queries_df, "asked", names_df, "name", 0.5, carry=["n"])
    assert_same_rows(
        joined_df, [("padaria sol", "PADARIA SOL", 1.0, n) for n in (1, 2, None)]
    )


def test_candidates_are_ranked_without_extra_inner_join(spark, tiny_dir):
    assert "Inner" not in get_query_plan(link_requests_by_name(spark, tiny_dir))
