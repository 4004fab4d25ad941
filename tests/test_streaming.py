"""Tests for the streaming jobs, using synthetic deliveries, shards and requests."""

from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from firmario.streaming.archives import ShardIngest
from firmario.streaming.base import read_table_stream, watch_archives
from firmario.streaming.deliveries import (
    DeactivationAlerts,
    LatestEstablishments,
    SavedSearchMatches,
)
from firmario.streaming.id_checks import HourlyIdCheckCounts
from tests.comparison import assert_same_rows
from tests.support import make_register_df, write_files, make_zip

DELIVERIES_TABLE = "estabelecimentos_monthly"


def delivery(company, snapshot, delivery_id, status=None, name=None):
    key = {"cnpj_basico": company, "cnpj_ordem": "0001", "cnpj_dv": "00"}
    return key | {
        "snapshot": snapshot,
        "delivery_id": delivery_id,
        "situacao_cadastral": status,
        "nome_fantasia": name,
    }


def land(spark, folder, table, *rows):
    make_register_df(spark, table, rows).coalesce(1).write.parquet(
        str(folder / "landing"), mode="append"
    )
    return read_table_stream(spark, str(folder / "landing"), table)


def crash_before_commit(job, stream):
    """Fail a job after it writes a micro-batch but before the checkpoint commit, so a restart replays the batch."""
    original_store = job.store

    def store_and_fail(batch_df, batch_id):
        original_store(batch_df, batch_id)
        raise InterruptedError

    job.store = store_and_fail
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        job.catch_up(stream)


def test_shards_are_ingested_exactly_once_from_watched_folder(spark, tmp_path):
    def create_job():
        return ShardIngest(spark, str(tmp_path / "job"), "paises")

    landing_dir = write_files(
        tmp_path / "land ing",
        {"a b/Paises0.zip": make_zip("1;x\n\n1;x"), "Paises1.zip": b"junk"},
    )
    crash_before_commit(create_job(), watch_archives(spark, landing_dir))
    create_job().catch_up(watch_archives(spark, landing_dir))
    write_files(
        tmp_path / "land ing",
        {"Paises2.zip": make_zip("2;y"), "Socios0.zip": make_zip("3;z")},
    )
    create_job().catch_up(watch_archives(spark, landing_dir))
    expected = [
        ("1", "x", "a b/Paises0.zip", 1),
        ("1", "x", "a b/Paises0.zip", 2),
        ("2", "y", "Paises2.zip", 1),
    ]
    assert_same_rows(create_job().result(), expected)
    assert_same_rows(
        create_job().quarantine().drop("reason"), [("Paises1.zip", "corrupt")]
    )


def test_late_snapshot_is_counted_without_overwriting_latest_record(spark, tmp_path):
    batches = [
        [delivery("a", "2026-03", 1, "08"), delivery(None, "2026-03", 2)],
        [delivery("a", "2026-01", 3, "02", "LATE"), delivery("a", "2026-03", 1, "08")],
    ]
    for rows in batches:
        job = LatestEstablishments(spark, str(tmp_path / "job"))
        job.catch_up(land(spark, tmp_path, DELIVERIES_TABLE, *rows))
    assert job.result().collect() == [
        ("a", "0001", "00", "2026-03", 1, "08", None, None, "2026-01", 2)
    ]


def test_corrections_create_update_and_retract_alerts(spark, tmp_path):
    def ingest_and_get_alerts(*rows):
        job = DeactivationAlerts(spark, str(tmp_path / "job"))
        job.catch_up(land(spark, tmp_path, DELIVERIES_TABLE, *rows))
        return job.result().select("cnpj_basico", "new_status")

    active = [delivery(company, "2025-12", 1, "02") for company in "abc"] + [
        delivery("gap", "2025-11", 1, "02")
    ]
    closed = [
        delivery(company, "2026-01", 2, "08")
        for company in ["a", "b", "c", "late", "gap"]
    ]
    assert_same_rows(
        ingest_and_get_alerts(*active, *closed), [("a", "08"), ("b", "08"), ("c", "08")]
    )
    current_month = [
        delivery("a", "2026-01", 3, None),
        delivery("b", "2026-01", 3, "03"),
    ]
    previous_month = [
        delivery("c", "2025-12", 3, "04"),
        delivery("late", "2025-12", 1, "02"),
    ]
    assert_same_rows(
        ingest_and_get_alerts(*current_month, *previous_month),
        [("b", "03"), ("late", "08")],
    )


def test_search_matches_are_deduplicated_with_earliest_month_and_max_score(
    spark, tmp_path
):
    search = {
        "search_id": 1,
        "kind": "fuzzy",
        "target_field": "nome_fantasia",
        "query_text": "padaria sol",
    }
    deliveries = [
        delivery("a", "2026-02", 1, name="PADARIA SOL"),
        delivery("a", "2026-01", 2, name="PADARIA LUA"),
    ]
    for row in deliveries:
        job = SavedSearchMatches(
            spark,
            str(tmp_path / "job"),
            make_register_df(spark, "saved_searches", [search]),
        )
        job.catch_up(
            land(
                spark,
                tmp_path,
                DELIVERIES_TABLE,
                row,
                delivery("b", "2026-01", 3, name="OFICINA"),
            )
        )
    assert job.result().collect() == [(1, "a", "0001", "00", "2026-01", 1.0)]


def test_requests_are_counted_once_despite_duplicates_and_replays(spark, tmp_path):
    establishments = [delivery("00000001", "", 0, "02"), delivery("00000002", "", 0)]
    register_df = make_register_df(spark, "estabelecimentos", establishments)

    def create_job():
        return HourlyIdCheckCounts(spark, str(tmp_path / "job"), register_df)

    def land_requests(*requests):
        rows = [
            {
                "request_id": request_id,
                "typed_id": typed_id,
                "requested_at": datetime(2026, 1, day, 9),
            }
            for request_id, typed_id, day in requests
        ]
        return land(spark, tmp_path, "match_requests", *rows)

    create_job().catch_up(land_requests((1, "1/0001-00", 5), (2, "none", 5)))
    stream = land_requests(
        (1, "1/0001-00", 5), (3, "00000001000100", 5), (4, "2000100", 1), (5, "77", 1)
    )
    crash_before_commit(create_job(), stream)
    create_job().catch_up(stream)
    expected = {
        "2026-01-05 09": {"active": 2, "no_id": 1},
        "2026-01-01 09": {"inactive": 1, "unknown": 1},
    }
    assert_same_rows(
        create_job().result(),
        [(hour, *kv) for hour, counts in expected.items() for kv in counts.items()],
    )
