"""Helpers for building small synthetic test corpora."""

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from playlake.session import create_local_table

type Rows = list[tuple[int | None, str | None]]

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = (
    "ka",
    "lo",
    "min",
    "ter",
    "sa",
    "vu",
    "ren",
    "di",
    "pol",
    "é",
    "sh",
    "ona",
    "bri",
    "gu",
)
_SHORT_WORDS = ("the", "of", "a", "in", "to", "and", "is", "it")

# Null, empty and blank texts, unusual whitespace and characters, a duplicate row, a duplicate ID, and null IDs.
EDGE_CASE_ROWS: Rows = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\r\x0b\x0c "),
    (9004, "Ünï\u00a0cödé İ 😀\u2003wide\x1cseparator\x00nul"),
    (9005, "twice the same row"),
    (9005, "twice the same row"),
    (9006, "one id"),
    (9006, "with two texts"),
    (None, "a row without id"),
    (None, None),
    (-7, "TWICE the  same row"),
]


def ascii_lower(text: str) -> str:
    return text.translate(_LOWER_CASE)


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(rng: random.Random, n_words: int) -> list[str]:
    def generate_word() -> str:
        return (
            rng.choice(_SHORT_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )

    return [generate_word() for _ in range(n_words)]


def generate_prose(rng: random.Random, n_words: int) -> str:
    words = generate_words(rng, n_words)
    return " ".join(
        " ".join(words[start : start + 11]).capitalize() + "."
        for start in range(0, n_words, 11)
    )


def generate_low_quality_text(rng: random.Random, n_words: int) -> str:
    """Generate prose with one of four randomly chosen quality defects."""
    words = split(generate_prose(rng, n_words))
    return rng.choice(
        [
            " ".join(word + rng.choice("#*$%&") * 3 for word in words),
            " ".join(f"{word.upper()}!!" for word in words),
            " | ".join(word for word in words if len(word) > 3),
            " ".join(word for word in words[: n_words // 7] for _ in range(7)),
        ]
    )


def table(
    spark: SparkSession, rows: Rows, conflicting_cols: Iterable[str] = ()
) -> DataFrame:
    """Create a multi-partition DataFrame with an extra string column for each name in ``conflicting_cols``."""
    docs = create_local_table(spark, rows, "doc_id long, text string").repartition(3)
    return docs.selectExpr("*", *(f"'extra' AS {name}" for name in conflicting_cols))
