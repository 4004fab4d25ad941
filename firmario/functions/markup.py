"""Extract link targets from HTML."""

from __future__ import annotations

import html
import json
import sys
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

_VALUE = r"""(?:"[^"]*+"|'[^']*+'|[^\s>]*+)"""
_ATTRIBUTE = rf"[^\s/>][^\s/>=]*+(?:\s*+=\s*+{_VALUE})?+"
_HREF = r"href(?![^\s/>=])"
_TAG_REST = rf"(?:[\s/]++|{_ATTRIBUTE})*+"
# Also match comments, scripts and other tags so that their contents are never mistaken for an anchor.
_MARKUP = "(?is)" + "|".join(
    [
        r"<!--.*?(?:-->|\z)",
        r"<script(?=[\s/>]).*?(?:</script(?=[\s/>])|\z)",
        r"<style(?=[\s/>]).*?(?:</style(?=[\s/>])|\z)",
        rf"<a(?=[\s/])(?:[\s/]++|(?!{_HREF}){_ATTRIBUTE})*+({_ATTRIBUTE}){_TAG_REST}>",
        rf"<[a-z][^\s/>]*+{_TAG_REST}",
    ]
)
_ASSIGNED_VALUE = r"""(?s)=\s*+(["']?)(.*)\1\z"""
# In an attribute, text such as "&copy=1" is part of a query string; matching the "=" prevents decoding it.
_ENTITY_OR_TEXT_PATTERN = (
    r"&(?:#[0-9]+;?|#[xX][0-9a-fA-F]+;?|[a-zA-Z][a-zA-Z0-9]*[;=]?)?|[^&]+"
)
# Longer numbers are safe to truncate: the captured digits already exceed the maximum code point.
_DECIMAL_CODE, _HEX_CODE = "^&#0*([0-9]{1,8})", "^&#[xX]0*([0-9a-fA-F]{1,7})"
# HTML drops or replaces control characters below this code point.
_FIRST_PLAIN_CODE = 0xA0
_UTF_32_BOM = "0000FEFF"


def extract_href_attributes(page: Column | str) -> Column:
    """Extract the raw ``href`` attribute of each anchor, in document order."""
    return F.array_remove(F.regexp_extract_all(page, F.lit(_MARKUP), 1), "")


def _decode_code_point(code: Column) -> Column:
    """Decode a numeric character reference; noncharacters become empty strings and invalid code points U+FFFD."""
    lookup = F.from_json(
        F.lit(json.dumps([html.unescape(f"&#{n};") for n in range(_FIRST_PLAIN_CODE)])),
        "ARRAY<STRING>",
    )
    return (
        F.when(code < _FIRST_PLAIN_CODE, lookup[code])
        .when(code.between(0xD800, 0xDFFF) | (code > sys.maxunicode), "\ufffd")
        .when(code.between(0xFDD0, 0xFDEF) | (code % 0x10000 >= 0xFFFE), "")
        .otherwise(
            F.decode(
                F.unhex(F.concat(F.lit(_UTF_32_BOM), F.lpad(F.hex(code), 8, "0"))),
                "UTF-32",
            )
        )
    )


def _decode_entity(piece: Column) -> Column:
    entity_map = F.from_json(F.lit(json.dumps(html5)), "MAP<STRING, STRING>")
    return (
        F.when(~piece.startswith("&"), piece)
        .when(
            piece.rlike(_DECIMAL_CODE),
            _decode_code_point(F.regexp_extract(piece, _DECIMAL_CODE, 1).cast("int")),
        )
        .when(
            piece.rlike(_HEX_CODE),
            _decode_code_point(
                F.conv(F.regexp_extract(piece, _HEX_CODE, 1), 16, 10).cast("int")
            ),
        )
        .otherwise(
            F.coalesce(F.try_element_at(entity_map, F.substr(piece, F.lit(2))), piece)
        )
    )


def extract_attribute_value(attribute: Column | str) -> Column:
    """Extract the unquoted value of a raw attribute, or an empty string if it has none."""
    return F.regexp_extract(attribute, _ASSIGNED_VALUE, 2)


def decode_entities(value: Column) -> Column:
    """Decode the named and numeric character references in an attribute value."""
    tokens = F.regexp_extract_all(value, F.lit(_ENTITY_OR_TEXT_PATTERN), 0)
    return F.when(
        value.contains("&"), F.array_join(F.transform(tokens, _decode_entity), "")
    ).otherwise(value)
