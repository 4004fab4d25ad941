import random
from collections import defaultdict
from itertools import combinations, product

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from firmario.operators.frames import literal_frame
from firmario.operators.overlap import candidate_pairs, overlapping_sets, shared_members
from firmario.operators.postings import prune_postings
from firmario.operators.search import fuzzy_filter
from firmario.operators.similarity_join import (
    similar_groups,
    similar_pairs,
    similarity_join,
)
from firmario.plans import name_search
from firmario.plans.matching import approx_similar_legal_names
from firmario.plans.name_search import NameIndex, read_names
from tests.comparison import assert_same_rows
from tests.support import (
    reference_similarity,
    plain_trigrams,
    get_query_plan,
    read_rows,
    make_register_df,
    stop,
    write_tables,
)


def generate_random_texts(seed, n):
    """Generate (group, text) rows from a small alphabet so that many pairs score near any threshold."""
    rng = random.Random(seed)
    texts = ["".join(rng.choices("aabc ", k=rng.randint(0, 12))) for _ in range(n)]
    rows = [(rng.choice(["x", "x", "y", None]), text) for text in [*texts, None, "---"]]
    return rows + [("x", "a"), ("x", "ab"), ("x", "A"), ("alone", "a")]


def score_pairs(pairs, threshold):
    for (left_group, left_text), (right_group, right_text) in pairs:
        score = reference_similarity(
            plain_trigrams(left_text), plain_trigrams(right_text)
        )
        if left_group == right_group and score >= threshold:
            yield left_group, left_text, right_text, score


def make_legal_names_df(spark, names):
    rows = [("razao_social", name, name) for name in names]
    return literal_frame(
        spark, rows, "target_field STRING, cnpj_basico STRING, name STRING"
    )


def distinct(rows):
    return sorted({row for row in rows if None not in row})


@pytest.mark.parametrize(
    "threshold, common_from", [(0.2, 0), (0.5, 20), (0.7, 0), (0.8, 10_000), (1.0, 0)]
)
def test_similar_pairs_match_brute_force(spark, threshold, common_from):
    rows = generate_random_texts(1, 300)
    texts_df = literal_frame(spark, rows, "g STRING, t STRING")
    pairs_df = similar_pairs(texts_df, "t", threshold, ["g"], common_from=common_from)
    assert_same_rows(pairs_df, score_pairs(combinations(distinct(rows), 2), threshold))


@pytest.mark.parametrize("n_texts", [100, 1200])
def test_similar_pairs_exclude_texts_with_same_sole_owner(spark, n_texts):
    rows = [
        (*row, "chain" if i % 5 else str(i % 3))
        for i, row in enumerate(generate_random_texts(5, n_texts))
    ]
    owners = defaultdict(set)
    for group, text, owner in rows:
        owners[group, text].add(owner)
    scored_pairs = score_pairs(combinations(distinct(owners), 2), 0.7)
    expected = [
        (group, a, b, score)
        for group, a, b, score in scored_pairs
        if len(owners[group, a] | owners[group, b]) > 1
    ]
    texts_df = literal_frame(spark, rows, "g STRING, t STRING, o STRING")
    assert_same_rows(similar_pairs(texts_df, "t", 0.7, ["g"], owner="o"), expected)


@pytest.mark.parametrize("n_texts", [150, 900])
def test_similar_groups_are_connected_components(spark, n_texts):
    rows = generate_random_texts(6, n_texts)
    components = {row: frozenset([row]) for row in distinct(rows)}
    for group, a, b, _ in score_pairs(combinations(distinct(rows), 2), 0.65):
        merged = components[group, a] | components[group, b]
        components.update(dict.fromkeys(merged, merged))
    labelled_df = similar_groups(
        literal_frame(spark, rows, "g STRING, t STRING"), "t", 0.65, ["g"]
    )
    actual_df = (
        labelled_df.groupBy("component")
        .agg(F.sort_array(F.collect_list(F.struct("g", "t"))))
        .drop("component")
    )
    assert_same_rows(
        actual_df,
        [
            (sorted(members),)
            for members in set(components.values())
            if len(members) > 1
        ],
    )


def test_near_duplicates_do_not_cause_pair_explosion(spark):
    name_expr = "concat('PADARIA E CONFEITARIA SOL NASCENTE FILIAL ', id) AS t"
    branches_df = spark.range(50_000).selectExpr(
        name_expr, "if(id = 0, 'imitator', 'chain') AS o"
    )
    assert similar_groups(branches_df, "t", 0.6).groupBy("component").count().select(
        "count"
    ).collect() == [(50_000,)]
    assert similar_pairs(branches_df, "t", 0.6, owner="o").count() == 49_999


def test_similarity_join_is_exact_with_salted_keys(spark, as_if_large):
    left_rows = generate_random_texts(2, 100)
    right_rows = generate_random_texts(3, 300)
    dfs = literal_frame(spark, left_rows, "g STRING, l STRING"), literal_frame(
        spark, right_rows, "g STRING, r STRING"
    )
    joined_df = similarity_join(dfs[0], "l", dfs[1], "r", 0.4, ["g"], common_from=20)
    assert_same_rows(
        joined_df, score_pairs(product(distinct(left_rows), distinct(right_rows)), 0.4)
    )


def test_approx_name_matching_has_high_recall_and_finds_all_identical_trigram_sets(
    spark, dirty_dir, tmp_path
):
    rows = read_rows(dirty_dir, "empresas") + [
        {"razao_social": text} for _, text in generate_random_texts(7, 900)
    ]
    names = distinct(("", row["razao_social"]) for row in rows)
    expected = {pair[1:] for pair in score_pairs(combinations(names, 2), 0.7)}
    actual = approx_similar_legal_names(
        spark, write_tables(spark, tmp_path, empresas=rows)
    ).collect()
    assert {pair for pair in expected if pair[2] == 1} < set(actual) <= expected
    assert len(actual) == len(set(actual)) >= 0.95 * len(expected) > 100


@pytest.mark.parametrize("min_shared", [2, 3])
def test_overlapping_sets_match_brute_force(spark, min_shared):
    rng = random.Random(4)
    weights = [1 / rank for rank in range(1, 61)]
    sets = {
        owner: set(rng.choices(range(60), weights, k=rng.randint(1, 7)))
        for owner in range(120)
    }
    sets[120] = set(range(80))
    memberships_df = literal_frame(
        spark, [(o, m) for o, members in sets.items() for m in members], "o INT, m INT"
    )
    pairs = [
        (a, b, len(sets[a] & sets[b]), reference_similarity(sets[a], sets[b]))
        for a, b in combinations(sets, 2)
    ]
    assert_same_rows(
        overlapping_sets(memberships_df, "o", "m", min_shared),
        [pair for pair in pairs if pair[2] >= min_shared],
    )


def test_member_shared_by_all_sets_does_not_cause_pair_explosion(spark):
    memberships_df = spark.range(100_000).selectExpr(
        "id AS o", "explode(array(-1, id div 2)) AS m"
    )
    assert overlapping_sets(memberships_df, "o", "m").count() == 50_000


def test_sets_of_two_frequent_members_are_candidates_only_if_both_match(spark):
    cells_df = spark.range(10_001).selectExpr("id AS owner", "id % 10000 AS cell")
    memberships_df = cells_df.selectExpr(
        "owner", "explode(array(cell % 100, 100 + cell div 100)) AS member"
    )
    assert_same_rows(
        candidate_pairs(shared_members(memberships_df, 2)), [(0, 2, 10_000, 2)]
    )
    assert_same_rows(
        overlapping_sets(memberships_df, "owner", "member"), [(0, 10_000, 2, 1.0)]
    )


def test_superset_overlaps_every_small_set(spark, as_if_large):
    memberships_df = spark.range(2_000).selectExpr(
        "explode(array(-1, id div 2)) AS o", "id AS m"
    )
    assert_same_rows(
        overlapping_sets(memberships_df, "o", "m"),
        [(-1, o, 2, 0.001) for o in range(1_000)],
    )


def test_reopened_index_is_sorted_and_matches_full_scan(spark, dirty_dir, tmp_path):
    names_df = read_names(spark, dirty_dir)
    NameIndex.build(names_df, str(tmp_path))
    files = sorted(tmp_path.glob("*/postings.parquet/*.parquet"))
    terms = [
        (row["term"], row["target_field"])
        for file in files
        for row in pq.read_table(file).to_pylist()
    ]
    assert len(files) > 1 and terms == sorted(terms)
    search = {
        "search_id": 1,
        "kind": "fuzzy",
        "target_field": "nome_fantasia",
        "query_text": "restaurnte",
    }
    hits_df = NameIndex.open(spark, str(tmp_path)).search(
        make_register_df(spark, "saved_searches", [search]), 0.2
    )
    full_scan_df = fuzzy_filter(
        names_df.filter("target_field = 'nome_fantasia'"), "name", "restaurnte", 0.2
    ).distinct()
    assert "In(term" in get_query_plan(hits_df) and not full_scan_df.isEmpty()
    assert_same_rows(hits_df.drop("search_id"), full_scan_df.drop("target_field"))


def test_search_does_not_probe_most_frequent_trigrams(spark, tmp_path):
    names_df = make_legal_names_df(spark, [f"{number} LTDA" for number in range(300)])
    search = {
        "search_id": 1,
        "kind": "fuzzy",
        "target_field": "razao_social",
        "query_text": "PADARIA 123 LTDA",
    }
    probes_df = NameIndex.build(names_df, str(tmp_path)).probes(
        make_register_df(spark, "saved_searches", [search]), 0.3
    )
    assert {row.term for row in probes_df.collect()} == plain_trigrams("PADARIA 123")


def test_interrupted_rebuild_preserves_previous_index(spark, tmp_path, monkeypatch):
    NameIndex.build(make_legal_names_df(spark, ["PADARIA SOL"]), str(tmp_path))
    monkeypatch.setattr(name_search, "write_postings", stop)
    with pytest.raises(InterruptedError):
        NameIndex.build(make_legal_names_df(spark, ["OFICINA LUA"]), str(tmp_path))
    search = {
        "search_id": 1,
        "kind": "fuzzy",
        "target_field": "razao_social",
        "query_text": "padaria sol",
    }
    hits_df = NameIndex.open(spark, str(tmp_path)).search(
        make_register_df(spark, "saved_searches", [search])
    )
    assert hits_df.collect() == [(1, "PADARIA SOL", "PADARIA SOL", 1.0)]


@pytest.mark.parametrize("n_terms", [0, 25, 500, 3000])
def test_pruning_keeps_matching_postings_for_any_term_count(spark, n_terms):
    postings_df = spark.range(9000).selectExpr("concat('é\\'', id) AS term")
    probes_df = postings_df.orderBy("term").limit(n_terms)
    assert_same_rows(prune_postings(postings_df, probes_df), probes_df)
