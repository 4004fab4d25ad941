"""Synthetic documents and pure-Python reference implementations for testing the operators."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmario.operators.frames import literal_frame

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING"
SYLLABLES = {
    "en": "th er on an re he in ed nd ing wh sh".split(),
    "fr": "eau é è oi ou que aux ment elle ç ier".split(),
    "ru": "ст но ен то на ов ни ра во ко жи".split(),
}
# Column names that the operators use internally, plus one that needs quoting.
COLLIDING_COLUMN_NAMES = "key row kept score size rank copies digest node part hash offset length count id variant a.b".split()
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed: object, n_words: int, lang: str = "en") -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(n_words)
    )


def replace_words(text: str, positions: Iterable[int], suffix: object = "") -> str:
    words = text.split(" ")
    for position in positions:
        words[position] = f"edit{position}{suffix}"
    return " ".join(words)


def make_edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Build rows with nulls in each column, empty, blank and very long texts, ties, and duplicate rows and IDs."""
    texts = [
        None,
        "",
        " \t\n",
        "12 %",
        "Ação 🙂 x\0",
        "SAME Words",
        "same words",
        "ÉA",
        "éa",
        "x" * 100_000,
    ]
    texts += [generate_text("long", 120_000), "again " * 5_000]
    rows = [(first_id + offset, text, "en", "odd") for offset, text in enumerate(texts)]
    duplicate_row = (first_id + 50, generate_text("repeated", 70), "en", None)
    rows += [
        duplicate_row,
        duplicate_row,
        (None, None, None, None),
        (None, generate_text("no id", 70), None, "odd"),
    ]
    return rows + [
        (first_id + 51, generate_text(seed, 70), "en", "odd")
        for seed in ("one", "other")
    ]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a documents DataFrame with extra columns to test name collisions. Rows may omit language and source."""
    df = literal_frame(
        spark,
        [(*row, "en", "web")[:4] if len(row) == 2 else row for row in rows],
        SCHEMA,
    )
    return df.select(
        "*",
        *[
            F.create_map(F.lit("extra"), F.lit(1)).alias(name)
            for name in COLLIDING_COLUMN_NAMES
        ],
    )


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def find_connected_components(
    n_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[set[int]]:
    """Return the connected component of each node."""
    components = [{node} for node in range(n_nodes)]
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            for node in list(components[dst]):
                components[node] = components[src]
    return components


def min_id(ids: Iterable[int | None]) -> int | None:
    return min((value for value in ids if value is not None), default=None)
