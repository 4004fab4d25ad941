"""Tests that query plans prune their scans, avoid Python workers and materialize to the shared folder."""

import pytest

from firmario.cli import discover_jobs
from firmario.session import run_concurrently
from firmario.sources import paths
from firmario.workspace import materialize, scratch_scope, get_shared_folder
from tests.support import get_query_plan

JOBS = discover_jobs()


def test_attribute_filters_are_pushed_down(spark, tiny_dir):
    plan = get_query_plan(JOBS["filter_establishments"](spark, tiny_dir))
    assert (
        "EqualTo(uf,SP), EqualTo(situacao_cadastral,02), EqualTo(cnae_fiscal_principal,6201501)"
        in plan
    )
    assert "logradouro" not in plan and "Exchange" not in plan


def test_top_k_contacts_avoid_global_sort(spark, tiny_dir):
    plan = get_query_plan(JOBS["fuzzy_company_contacts"](spark, tiny_dir))
    assert (
        "TakeOrderedAndProject" in plan
        and "rangepartitioning" not in plan
        and "capital_social" not in plan
    )


def test_small_lookups_are_broadcast_without_shuffle(spark, tiny_dir):
    plan = get_query_plan(JOBS["decode_establishments"](spark, tiny_dir))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_documents_are_parsed_once_with_pruned_schema(spark, tiny_dir):
    plan = get_query_plan(JOBS["find_simples_documents"](spark, tiny_dir))
    assert plan.count("from_json(") == 1 and "socios" not in plan


@pytest.mark.parametrize(
    "job",
    ["fuzzy_filter_all_names", "search_document_words", "build_company_documents"],
)
def test_text_and_document_jobs_avoid_python_workers(spark, tiny_dir, job):
    plan = get_query_plan(JOBS[job](spark, tiny_dir))
    assert "Python" not in plan and "Arrow" not in plan


def test_materialize_writes_to_shared_folder(spark):
    files = [
        paths.absolute(spark, file) for file in materialize(spark.range(3)).inputFiles()
    ]
    assert files and all(
        file.startswith(paths.absolute(spark, get_shared_folder(spark)))
        for file in files
    )


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        (files,) = run_concurrently(
            spark, lambda n: materialize(spark.range(n)).inputFiles(), [3]
        )
        assert paths.exists(spark, files[0])
    assert not paths.exists(spark, files[0]) and outer_df.count() == 3
