"""Parse typed values from raw strings. Invalid input returns null instead of raising an error."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from datetime import date
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(20,2)"
EARLIEST_DATE = date(1900, 1, 1)


def is_full_match(text: Column | str, pattern: str) -> Column:
    """Check whether the pattern matches the entire string, including any trailing newline."""
    return F.regexp_like(text, F.lit(rf"\A(?:{pattern})\z"))


def number(
    text: Column | str, data_type: str = MONEY_TYPE, decimal_mark: str = ","
) -> Column:
    """Parse a number with an optional minus sign and an optional fraction after ``decimal_mark`` or a dot.

    Surrounding spaces are ignored. Decimal types round half away from zero and return null on overflow.
    """
    trimmed = F.trim(text)
    is_number = is_full_match(
        trimmed, rf"-?[0-9]+(?:[.{re.escape(decimal_mark)}][0-9]+)?"
    )
    return F.when(
        is_number,
        F.replace(trimmed, F.lit(decimal_mark), F.lit(".")).try_cast(data_type),
    )


def parse_valid_date(text: Column | str, max_date: date) -> Column:
    """Parse a ``yyyyMMdd`` string; return null unless it is a valid date from 1900 through ``max_date``."""
    iso_date = F.concat_ws(
        "-", F.substring(text, 1, 4), F.substring(text, 5, 2), F.substring(text, 7, 2)
    )
    in_range = F.substring(text, 1, 8).between(
        f"{EARLIEST_DATE:%Y%m%d}", f"{max_date:%Y%m%d}"
    )
    return F.when(is_full_match(text, "[0-9]{8}") & in_range, iso_date.try_cast("date"))


def label(code: Column | str, labels: Mapping[str, str]) -> Column:
    """Look up a code's label in a small static mapping; return null for unknown codes."""
    mapping = F.create_map(*[F.lit(text) for pair in labels.items() for text in pair])
    return F.try_element_at(mapping.cast("map<string,string>"), code)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine any number of conditions with AND."""
    return reduce(and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine any number of conditions with OR."""
    return reduce(or_, conditions, F.lit(False))


def any_null(columns: Iterable[str]) -> Column:
    """Check whether any of the columns is null."""
    return any_of(F.isnull(column) for column in columns)
