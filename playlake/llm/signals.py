"""Text quality signals, each a column expression over a full text or its words."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from playlake.functions.arrays import bind
from playlake.llm.documents import (
    WORD,
    split_lines,
    or_empty,
    ngram_hashes,
    word_ngrams,
)

SYMBOL = r"[#*$%&|<>]"
CAPITALS = r"\p{Lu}{2,}+"


def match_count(text: Column, pattern: str) -> Column:
    """Count the matches of ``pattern`` in ``text``."""
    return F.regexp_count(or_empty(text), F.lit(pattern)).cast("long")


def distinct_count(values: Column) -> Column:
    """Count the distinct values in an array."""
    return F.size(F.array_distinct(values))


def consecutive_repeat_count(words: Column) -> Column:
    """Count the words that equal the preceding word."""
    return F.size(F.filter(words, lambda word, i: word == F.get(words, i - 1))).cast(
        "long"
    )


def duplicate_line_count(text: Column) -> Column:
    """Count the lines that duplicate an earlier line, ignoring lines without words."""
    nonblank_lines = F.filter(split_lines(text), lambda line: line.rlike(WORD))
    return bind(
        nonblank_lines, lambda lines: F.size(lines) - distinct_count(lines)
    ).cast("long")


def repeated_word_count(words: Column, width: int) -> Column:
    """Count the words covered by repeated n-grams of ``width`` words, including first occurrences."""
    # Distinct hashes imply distinct n-grams, so most texts can skip building the n-gram strings.
    all_distinct = bind(
        ngram_hashes(words, width),
        lambda hashes: distinct_count(hashes) == F.size(hashes),
    )
    ngrams = F.transform(
        word_ngrams(words, width),
        lambda text, i: F.struct(text.alias("text"), i.alias("start")),
    )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["text"].isin(
                F.get(sorted_ngrams, i - 1)["text"], F.get(sorted_ngrams, i + 1)["text"]
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts, lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(width))
        )
        return F.aggregate(increments, F.lit(0), lambda total, count: total + count)

    return (
        F.when(all_distinct, 0)
        .otherwise(
            bind(bind(F.sort_array(ngrams), find_duplicate_starts), count_covered_words)
        )
        .cast("long")
    )
