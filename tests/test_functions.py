"""Tests for column expressions, using synthetic names and registry IDs."""

from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from firmario.functions.identifiers import (
    compute_check_digits,
    format_id,
    is_well_formed,
    typed_id,
)
from firmario.functions.text import split_comma_list, trigram_sort_key, trigrams, words
from firmario.functions.values import label, number, parse_valid_date
from firmario.operators.frames import literal_frame
from firmario.operators.search import fuzzy_filter, text_search, with_similarity
from tests.support import plain_trigrams


def make_text_df(spark, values):
    return literal_frame(spark, [(value,) for value in values], "text STRING")


def assert_expression_results(spark, expression, expected):
    assert (
        dict(make_text_df(spark, expected).select("text", expression).collect())
        == expected
    )


def test_trigrams_match_reference_implementation(spark):
    samples = [
        "",
        "---",
        "a",
        "AB ab",
        "SÃO JOÃO",
        "éa",
        "x\ny\tz",
        "1º 22",
        "𝒜𝒜𝒜 🏪 loja",
        "word " * 5000 + "end",
    ]
    assert_expression_results(
        spark,
        F.sort_array(trigrams("text")),
        {text: sorted(plain_trigrams(text)) for text in samples},
    )
    assert_expression_results(spark, trigrams("text"), {None: None})


def test_trigram_sort_key_preserves_lexicographic_order(spark):
    terms = sorted(plain_trigrams("zebra ação 9 a aa aaa яя 𠀀𠀁 𝒜"))
    assert [
        row.text
        for row in make_text_df(spark, terms[::-1])
        .orderBy(trigram_sort_key("text"))
        .collect()
    ] == terms


def test_similarity_ignores_case_order_and_separators(spark):
    expected = {
        "PADARIA SOL NASCENTE LTDA": 21 / 26,
        "NASCENTE, SOL - PADARIA": 1.0,
        "PADARIA SOL NACENTE": 18 / 23,
        "PADARIA LUA": 8 / 25,
        "---": 0.0,
        None: None,
    }
    assert (
        dict(
            with_similarity(
                make_text_df(spark, expected), "text", "padaria sol nascente"
            ).collect()
        )
        == expected
    )
    matches_df = fuzzy_filter(
        make_text_df(spark, expected), "text", "padaria sol nascente", threshold=8 / 25
    )
    assert dict(matches_df.collect()) == {
        text: score for text, score in expected.items() if score
    }


def test_query_without_trigrams_has_zero_similarity(spark):
    assert dict(
        with_similarity(make_text_df(spark, ["?", "a", None]), "text", "!").collect()
    ) == {"?": 0, "a": 0, None: None}


def test_words_normalizes_case_accents_and_plurals(spark):
    expected = {
        "Açaí, PADARIAS": ["acai", "padaria"],
        "açai gás": ["acai", "gas"],
        "boss obra obras": ["bos", "obra"],
    }
    assert_expression_results(spark, words("text"), expected)
    names = ["RESTAURANTE SOL", "Restaurantes Lua", "BARRESTAURANTE", None]
    assert [
        row.text
        for row in text_search(
            make_text_df(spark, names), "text", "restaurante"
        ).collect()
    ] == names[:2]


def test_parses_amounts_to_two_decimal_places(spark):
    valid = {
        "000000100000,50": "100000.50",
        " 2500.75 ": "2500.75",
        "10,005": "10.01",
        "-10,005": "-10.01",
        "7": "7",
    }
    invalid = [
        "1.500,00",
        "abc",
        "",
        "1e3",
        "+1",
        "10,",
        "5\n",
        "1" + "0" * 18,
        "9" * 18 + ",995",
        "9" * 60,
        None,
    ]
    assert_expression_results(
        spark,
        number("text"),
        {text: Decimal(value) for text, value in valid.items()}
        | dict.fromkeys(invalid),
    )


def test_parses_only_valid_dates_in_range(spark):
    valid = {
        "20240229": date(2024, 2, 29),
        "19000101": date(1900, 1, 1),
        "20251130": date(2025, 11, 30),
    }
    invalid = [
        "20230229",
        "19000229",
        "18991231",
        "20251201",
        "0",
        "00000000",
        "2024011",
        "20240101 ",
        "20241301",
    ]
    assert_expression_results(
        spark,
        parse_valid_date("text", date(2025, 11, 30)),
        valid | dict.fromkeys([*invalid, None]),
    )


def test_split_comma_list_trims_and_drops_empty_items(spark):
    assert_expression_results(
        spark,
        split_comma_list("text"),
        {" 1, ,2 2,,1 ": ["1", "2 2", "1"], "": [], None: []},
    )


def test_label_returns_null_for_unmapped_codes(spark):
    assert_expression_results(
        spark, label("text", {"01": "Micro"}), {"01": "Micro", "1": None, None: None}
    )
    assert_expression_results(spark, label("text", {}), {"01": None})


def test_typed_id_strips_punctuation_and_zero_pads(spark):
    expected = {
        "11.222.333/0001-81": "11222333000181",
        "42000107": "00000042000107",
        "-": None,
        "1" * 15: None,
    }
    assert_expression_results(spark, typed_id("text"), expected)


def test_registry_ids_are_formatted_and_validated(spark):
    rows = [
        ("11222333", "0001", "81"),
        ("00000000", "0001", "00"),
        ("1122233X", "0001", "81"),
        ("1", "0001", None),
    ]
    id_cols = ("company", "order", "check")
    ids_df = literal_frame(spark, rows, "company STRING, order STRING, check STRING")
    assert ids_df.select(
        format_id(*id_cols),
        F.when(is_well_formed(*id_cols), compute_check_digits(*id_cols[:2])),
    ).collect() == [
        ("11.222.333/0001-81", "81"),
        ("00.000.000/0001-00", "91"),
        ("11.222.33X/0001-81", None),
        (None, None),
    ]
