"""Tests for CSV block splitting and parsing, using synthetic valid and malformed input."""

import csv
import io

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from firmario.layout import Dialect
from firmario.sources.csv_blocks import CsvBlocks, UnparsableCsv


def read(text, block_chars=1000, dialect=None):
    parser = CsvBlocks(["a", "b", "c"], dialect or Dialect())
    tables = [
        parser.parse("".join(records).encode())
        for records in parser.cut(io.StringIO(text, ""), block_chars)
    ]
    return [tuple(row.values()) for table in tables for row in table.to_pylist()]


@settings(max_examples=300, deadline=None, database=None)
@given(
    records=st.lists(
        st.lists(st.text('a ;"\\\n\rÃ\0', max_size=5), min_size=1, max_size=3),
        max_size=8,
    ),
    quoting=st.sampled_from([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
    line_end=st.sampled_from(["\n", "\r\n"]),
    ends_last_line=st.booleans(),
    block_chars=st.integers(1, 60),
)
def test_records_round_trip_for_any_block_size(
    records, quoting, line_end, ends_last_line, block_chars
):
    lines = []
    for record in records:
        buffer = io.StringIO(newline="")
        csv.writer(buffer, delimiter=";", quoting=quoting).writerow(record)
        lines.append(buffer.getvalue().removesuffix("\r\n"))
    text = line_end.join(lines) + line_end * ends_last_line
    assert read(text, block_chars) == [
        tuple(field or None for field in (*record, "", "")[:3]) for record in records
    ]


@pytest.mark.parametrize("short_record", ["", "4;5\n"])
def test_tolerates_unescaped_quotes_and_bare_carriage_returns(short_record):
    text = f'\n5" disk;"a"b;NA\r\n\r\n{short_record}'
    assert read(text) == [('5" disk', "ab", "NA")] + [("4", "5", None)] * bool(
        short_record
    )
    assert read("a\rb;c;d\n") == [("a\rb", "c", "d")]


@pytest.mark.parametrize("block_chars", [2, 1000])
@pytest.mark.parametrize(
    "ending, reason",
    [
        ("4;5;6;7", "more than 3"),
        ("4;5;6;\n1;2;3", "more than 3"),
        ('4;"5\n', "unclosed"),
        ('"a""\n', "unclosed"),
    ],
)
def test_malformed_csv_raises_with_reason(ending, reason, block_chars):
    with pytest.raises(UnparsableCsv, match=reason):
        read("1;2;3\n" + ending, block_chars)


def test_quoted_field_can_span_multiple_blocks():
    long_field = "x;\n" * 100_000
    assert read(f'1;"{long_field}";3\n4\n', block_chars=16) == [
        ("1", long_field, "3"),
        ("4", None, None),
    ]


def test_parses_custom_dialect():
    dialect = Dialect(separator="|", quote="'", null_markers=("NA",))
    assert read("'a|''b'|NA|'NA'\n", dialect=dialect) == [("a|'b", None, None)]
    assert read("'NA'|x\n", dialect=dialect) == [(None, "x", None)]
