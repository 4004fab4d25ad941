"""Format and validate 14-digit registry IDs: eight company digits, four establishment digits and two check digits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmario.functions.text import extract_digits
from firmario.functions.values import all_of, is_full_match

PART_LENGTHS = (8, 4, 2)
ID_LENGTH = sum(PART_LENGTHS)

# Modulo-11 weights for the first and second check digits.
FIRST_WEIGHTS = (5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)
SECOND_WEIGHTS = (6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)


def format_id(company_col: str, order_col: str, check_col: str) -> Column:
    """Format the ID as ``NN.NNN.NNN/NNNN-NN``; return null unless all three parts have the expected length."""
    has_valid_lengths = all_of(
        F.length(part) == n
        for part, n in zip((company_col, order_col, check_col), PART_LENGTHS)
    )
    groups = [
        F.substring(company_col, start, length)
        for start, length in ((1, 2), (3, 3), (6, 3))
    ]
    return F.when(
        has_valid_lengths,
        F.concat(
            F.concat_ws(".", *groups), F.lit("/"), order_col, F.lit("-"), check_col
        ),
    )


def is_well_formed(company_col: str, order_col: str, check_col: str) -> Column:
    """Check that the three columns contain exactly eight, four and two digits. The result is never null."""
    parts = zip((company_col, order_col, check_col), PART_LENGTHS)
    return F.coalesce(
        all_of(is_full_match(part, f"[0-9]{{{n}}}") for part, n in parts), F.lit(False)
    )


def _check_digit(digits: Sequence[Column], weights: Sequence[int]) -> Column:
    # Multiplying by 10 negates the sum modulo 11; the final % 10 makes remainders 0 and 1 both yield digit 0.
    return (
        sum(digit * weight for digit, weight in zip(digits, weights, strict=True))
        * 10
        % 11
        % 10
    )


def compute_check_digits(company_col: str, order_col: str) -> Column:
    """Compute the two check digits for a company and establishment number; undefined for malformed input."""
    base_id = F.concat_ws("", company_col, order_col)
    digits = [
        F.ascii(F.substring(base_id, i + 1, 1)) - ord("0")
        for i in range(len(FIRST_WEIGHTS))
    ]
    first_digit = _check_digit(digits, FIRST_WEIGHTS)
    return F.concat(
        first_digit.cast("string"),
        _check_digit([*digits, first_digit], SECOND_WEIGHTS).cast("string"),
    )


def typed_id(text: Column | str) -> Column:
    """Normalize a user-entered ID by removing non-digits and zero-padding; null unless it has 1 to 14 digits."""
    digits = extract_digits(text)
    return F.when(
        F.length(digits).between(1, ID_LENGTH), F.lpad(digits, ID_LENGTH, "0")
    )


def full_id(company_col: str, order_col: str, check_col: str) -> Column:
    """Concatenate the key columns into an ID comparable with ``typed_id``; return null for a malformed key."""
    return F.when(
        is_well_formed(company_col, order_col, check_col),
        F.concat(company_col, order_col, check_col),
    )
