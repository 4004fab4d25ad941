import zipfile
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from firmario.layout import Dialect, Layout
from firmario.plans.consolidation import (
    ResumableConsolidation,
    audit_archives,
    consolidate,
    consolidate_configured_layout,
    consolidation_totals,
    read_consolidated,
)
from firmario.sources.archives import scan_zipped_csv
from firmario.sources.files import discover_archives
from firmario.sources.keyed_table import KeyedTable
from tests.comparison import assert_same_rows
from tests.support import read_shards, write_files, write_tables, make_zip

LAYOUT = Layout.from_dict(
    {"tables": {"lojas": {"columns": {"a": "string", "b": "str", "c": {}}}}}
)
VALID_CSV = '"01";"";"NA"\n"1";"a""b";"c\\"\n\n" x;\r\ny ";Ã\n'
VALID_ROWS = [("01", None, "NA"), ("1", 'a"b', "c\\"), (" x;\r\ny ", "Ã", None)]
# Synthetic test archives, including corrupt and misnamed files.
FILES = {
    "Lojas0.zip": make_zip(VALID_CSV),
    "old copy/100%/Lojas1.v2.zip": make_zip(VALID_CSV),
    "LojasEmptyMember.zip": make_zip(""),
    "LojasEmptyFile.zip": b"",
    "LojasCut.zip": make_zip(VALID_CSV)[:40],
    "LojasChecksum.zip": make_zip("1;2;3\n", compression=zipfile.ZIP_STORED).replace(
        b"1;2;3", b";;;;;"
    ),
    "LojasNone.zip": make_zip(),
    "LojasTwo.zip": make_zip(VALID_CSV, VALID_CSV),
    "LojasLong.zip": make_zip(VALID_CSV + "4;5;6;7"),
    "LojasQuote.zip": make_zip(VALID_CSV + '4;"5'),
    "lojas2.zip": make_zip(VALID_CSV),
    "Lojas/Other.zip": make_zip(VALID_CSV),
    "Lojas3.ZIP": make_zip(VALID_CSV),
}


@pytest.mark.parametrize("output_format", ["parquet", "csv"])
def test_loads_valid_shards_and_fully_rejects_invalid_shards(
    spark, tmp_path, caplog, output_format
):
    layout = replace(LAYOUT, output_format=output_format)
    output_dir = str(tmp_path / "out")
    input_dir = write_files(tmp_path / "in coming", FILES)
    for _ in range(2):
        audit_df = consolidate(spark, input_dir, output_dir, layout)
        assert_same_rows(
            read_consolidated(spark, output_dir, "lojas", layout), VALID_ROWS * 2
        )
    assert dict(audit_df.select("path", "status").collect()) == {
        **dict.fromkeys(
            ["Lojas0.zip", "old copy/100%/Lojas1.v2.zip", "LojasEmptyMember.zip"], "ok"
        ),
        **dict.fromkeys(
            ["LojasEmptyFile.zip", "LojasCut.zip", "LojasChecksum.zip"], "corrupt"
        ),
        **dict.fromkeys(["LojasNone.zip", "LojasTwo.zip"], "member_count"),
        **dict.fromkeys(["LojasLong.zip", "LojasQuote.zip"], "unparsable"),
        **dict.fromkeys(["lojas2.zip", "Lojas/Other.zip"], "ignored"),
    }
    assert (
        "path=LojasQuote.zip, status=unparsable, reason=unclosed quote" in caplog.text
    )
    expected_totals = [
        ("lojas", "a", 3, 7, 6, 0, 20),
        ("lojas", "b", 3, 7, 6, 2, 8),
        ("lojas", "c", 3, 7, 6, 2, 8),
    ]
    assert_same_rows(
        consolidation_totals(audit_df, output_dir, layout), expected_totals
    )


def test_preserves_existing_output_when_no_shard_is_valid(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    consolidate(
        spark,
        write_files(tmp_path / "first", {"Lojas0.zip": make_zip(VALID_CSV)}),
        output_dir,
        LAYOUT,
    )
    consolidate(
        spark, write_files(tmp_path / "second", {"Lojas0.zip": b""}), output_dir, LAYOUT
    )
    consolidate(spark, write_files(tmp_path / "third", {}), output_dir, LAYOUT)
    assert_same_rows(read_consolidated(spark, output_dir, "lojas", LAYOUT), VALID_ROWS)


def test_large_shard_is_split_and_rejected_on_error_in_later_block(
    spark, tmp_path, as_if_large
):
    text = "".join(
        f'{row_number};"two\nlines";{"x" * 100}\n' for row_number in range(1, 30_001)
    )
    large_zip = make_zip(text, compression=zipfile.ZIP_STORED)
    invalid_files = {
        "Lojas1.zip": make_zip(text + "1;2;3;4\n"),
        "Lojas2.zip": large_zip[:-30],
        "Lojas3.zip": large_zip[30:],
    }
    input_dir = write_files(tmp_path, {"Lojas0.zip": large_zip, **invalid_files})
    scan = scan_zipped_csv(discover_archives(spark, input_dir), LAYOUT)
    assert scan.blocks.filter("path = 'Lojas0.zip'").count() > 2
    match_counts_df = (
        scan.records("lojas")
        .groupBy("source_file", F.col("a") == F.col("source_row"))
        .count()
    )
    assert match_counts_df.collect() == [("Lojas0.zip", True, 30_000)]


@pytest.mark.parametrize(
    "config, message",
    [
        ({"output_format": "feather", "tables": {}}, "Unknown output format"),
        ({"tables": {"lojas": {"columns": {"a": "money"}}}}, "Unknown type"),
        ({"dialect": {"separator": "||"}, "tables": {}}, "one ASCII character"),
    ],
)
def test_rejects_invalid_layout(config, message):
    with pytest.raises(ValueError, match=message):
        Layout.from_dict(config)


def test_flat_layout_config_matches_nested_config():
    flat_config = {
        "csv_sep": "|",
        "export_format": "CSV",
        "dtypes": {"lojas": {"a": "string", "b": "str", "c": "string"}},
    }
    assert Layout.from_dict(flat_config) == replace(
        LAYOUT, dialect=Dialect(separator="|"), output_format="csv"
    )


def test_audit_matches_stdlib_reference(spark, data_dir):
    expected = [
        (s.path, s.table, s.status, len(s.records), len(s.content))
        for s in read_shards(data_dir)
    ]
    assert_same_rows(audit_archives(spark, data_dir), expected)


def test_audit_handles_corrupt_archives_without_accepting_bad_rows(spark, tmp_path):
    # Simulate corruption by overwriting each archive byte in turn, for every compression method.
    codecs = (
        zipfile.ZIP_STORED,
        zipfile.ZIP_DEFLATED,
        zipfile.ZIP_BZIP2,
        zipfile.ZIP_LZMA,
    )
    valid_zips = [make_zip("1;a\n2;b\n" * 9, compression=codec) for codec in codecs]
    mutated_zips = [
        data[:i] + byte + data[i + 1 :]
        for data in valid_zips
        for i in range(len(data))
        for byte in (b"\1", b"\xff")
    ]
    files = [
        {"path": f"Paises{index}.zip", "content": content}
        for index, content in enumerate(mutated_zips)
    ]
    audit_df = audit_archives(
        spark, write_tables(spark, tmp_path, archives=files)
    ).select("status", "n_rows")
    assert_same_rows(audit_df.distinct(), [("ok", 18), ("corrupt", 0)])


def test_configured_layout_casts_numbers_and_applies_null_markers(spark, tmp_path):
    content = make_zip('1;"NA";x;null; -1,255 ;na\n\n2;n/a;;;1.500,00\n3;;;;7.5')
    data_dir = write_tables(
        spark, tmp_path, archives=[{"path": "a/Empresa.zip", "content": content}]
    )
    expected = [
        ("a/Empresa.zip", 1, "1", None, "x", None, -1.255, "na", None),
        ("a/Empresa.zip", 2, "2", None, None, None, None, None, None),
        ("a/Empresa.zip", 3, "3", None, None, None, 7.5, None, None),
    ]
    assert_same_rows(consolidate_configured_layout(spark, data_dir), expected)


def test_configured_layout_keeps_every_record(spark, data_dir):
    shards = [shard for shard in read_shards(data_dir) if shard.table == "empresas"]
    expected = [
        (s.path, record_no, record[0])
        for s in shards
        for record_no, record in enumerate(s.records, 1)
    ]
    records_df = consolidate_configured_layout(spark, data_dir)
    assert_same_rows(records_df.select("path", "record_no", "cnpj_basico"), expected)


def test_resume_loads_each_shard_exactly_once(spark, tmp_path, monkeypatch):
    def create_job():
        return ResumableConsolidation(spark, str(tmp_path / "out"), "lojas", LAYOUT)

    def interrupt(*_):
        raise InterruptedError

    input_dir = write_files(
        tmp_path / "in",
        {"Lojas0.zip": make_zip("0"), "Lojas1.zip": make_zip("old"), "Lojas2.zip": b""},
    )
    assert create_job().run(input_dir) == 3
    write_files(
        tmp_path / "in",
        {
            "Lojas1.zip": make_zip("new\nnewer"),
            "Lojas2.zip": make_zip("2"),
            "Lojas3.zip": b"x",
        },
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "upsert", interrupt)
        create_job().run(input_dir)
    assert_same_rows(create_job().records().select("a"), [("0",), ("old",)])

    assert create_job().run(input_dir) == 3
    assert create_job().run(input_dir) == 0
    assert_same_rows(
        create_job().records().select("a"), [("0",), ("new",), ("newer",), ("2",)]
    )
    loaded_shards = [
        ("Lojas0.zip", 1, True, 1),
        ("Lojas1.zip", 2, True, 2),
        ("Lojas2.zip", 2, True, 1),
    ]
    assert_same_rows(
        create_job().shards(), [*loaded_shards, ("Lojas3.zip", 2, False, 0)]
    )
