"""Trigram extraction, similarity and search tokenization using built-in Spark expressions."""

from __future__ import annotations

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

_WORD_CHARACTER = r"[\p{L}\p{Nd}]"
SEPARATORS = r"[^\p{L}\p{Nd}]+"
# Match every three-character window except those ending in the two-space padding between words.
TRIGRAM_PATTERN = r"(?=(.(?!  )..))."
# All Unicode letters and digits are in the first four planes.
_LETTER_BITS = 18


def pad_words(text: Column | str) -> Column:
    """Lowercase the text and pad each word with two leading spaces and at least one trailing space."""
    return F.concat(
        F.lit("  "), F.regexp_replace(F.lower(text), SEPARATORS, "  "), F.lit(" ")
    )


def trigrams(text: Column | str) -> Column:
    """Return the distinct character trigrams of the words in the text.

    Words are lowercased runs of letters and digits, padded with two leading spaces and one trailing space.
    Accents are preserved. Null input returns null.
    """
    return F.array_distinct(
        F.regexp_extract_all(pad_words(text), F.lit(TRIGRAM_PATTERN), 1)
    )


def trigram_sort_key(term: Column | str) -> Column:
    """Encode a trigram as an order-preserving 54-bit integer, which Spark sorts much faster than a string."""
    code_points = [
        F.ascii(F.substring(term, position, 1)).cast("bigint") for position in (1, 2, 3)
    ]
    return (
        F.shiftleft(code_points[0], 2 * _LETTER_BITS)
        + F.shiftleft(code_points[1], _LETTER_BITS)
        + code_points[2]
    )


def count_matching_trigrams(text: Column | str, terms: Column) -> Column:
    """Count how many of the given trigrams occur in the text; much cheaper than extracting all its trigrams."""
    # Bind the padded text through a single-element array to avoid recomputing it for every term.
    return F.transform(
        F.array(pad_words(text)),
        lambda padded: F.size(F.filter(terms, lambda term: padded.contains(term))),
    )[0]


def jaccard(n_shared: Column, n_left: Column, n_right: Column) -> Column:
    """Compute Jaccard similarity from the intersection and set sizes; return 0 if both sets are empty."""
    return n_shared / F.greatest(n_left + n_right - n_shared, F.lit(1))


@cache
def _build_accent_mapping() -> tuple[str, str]:
    """Build the ``translate`` arguments that map lowercase accented letters to their base letters."""
    mapping = {}
    for letter in map(chr, range(0xC0, 0x3100)):
        decomposed = unicodedata.normalize("NFD", letter)
        base = "".join(
            char for char in decomposed if unicodedata.category(char) != "Mn"
        )
        if (
            len(base) == 1
            and base != letter
            and letter.isalpha()
            and letter == letter.lower()
        ):
            mapping[letter] = base
    return "".join(mapping), "".join(mapping.values())


def fold_case_and_accents(text: Column | str) -> Column:
    """Lowercase the text and strip accents, in both composed and decomposed form."""
    return F.regexp_replace(
        F.translate(F.lower(text), *_build_accent_mapping()), r"\p{Mn}+", ""
    )


def words(text: Column | str) -> Column:
    """Return distinct case- and accent-folded tokens, stripping a plural "s" from those of 4+ characters."""
    stemmed = F.regexp_replace(
        fold_case_and_accents(text),
        rf"s(?<={_WORD_CHARACTER}{{4}})(?!{_WORD_CHARACTER})",
        "",
    )
    return F.array_distinct(
        F.regexp_extract_all(stemmed, F.lit(f"{_WORD_CHARACTER}+"), 0)
    )


def extract_digits(text: Column | str) -> Column:
    """Remove all characters except ASCII digits."""
    return F.regexp_replace(text, "[^0-9]+", "")


def normalize_text(text: Column | str) -> Column:
    """Lowercase and trim the text, and collapse repeated spaces."""
    return F.regexp_replace(F.lower(F.trim(text)), " {2,}", " ")


def split_comma_list(text: Column | str) -> Column:
    """Split a comma-separated list into trimmed, non-empty items; return an empty array for null."""
    return F.regexp_extract_all(
        F.coalesce(text, F.lit("")), F.lit("[^, ](?:[^,]*[^, ])?"), 0
    )


def last_path_segment(path: Column | str) -> Column:
    """Return the segment after the last slash of a path or URL."""
    return F.substring_index(path, "/", -1)
