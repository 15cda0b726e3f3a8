"""Test recompression anchors, and check substring deduplication against a brute-force index of all windows."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playlake.llm import queries, queries_sql
from playlake.llm.recompression import window_anchors
from playlake.llm.substring_dedup import dedup_substrings
from playlake.llm.word_blocks import pair_hash
from tests.llm.corpus import EDGE_CASE_ROWS, generate_words, split, table
from tests.support.compare import assert_same_rows, collect_rows


def brute_force(rows, width):
    def build_windows(doc_id, words):
        return (
            []
            if doc_id is None
            else [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]
        )

    min_doc_ids = {}
    for doc_id, text in rows:
        for window in build_windows(doc_id, split(text)):
            min_doc_ids[window] = min(doc_id, min_doc_ids.get(window, doc_id))
    for doc_id, text in rows:
        words = split(text)
        starts = [
            start
            for start, window in enumerate(build_windows(doc_id, words))
            if min_doc_ids[window] < doc_id
        ]
        removed = {index for start in starts for index in range(start, start + width)}
        kept_words = [word for index, word in enumerate(words) if index not in removed]
        yield {
            "doc_id": doc_id,
            "n_words": len(words),
            "n_removed": len(removed),
            "kept_text": kept_words,
        }


def assert_matches_brute_force(docs, rows, width, **options):
    result = dedup_substrings(docs, width, **options).select(
        "doc_id", "n_words", "n_removed", "kept_text"
    )
    actual = [
        row | {"kept_text": split(row["kept_text"])} for row in collect_rows(result)
    ]
    assert_same_rows(actual, list(brute_force(rows, width)))


SYMBOLS = st.lists(st.integers(0, 3), max_size=80)


@settings(deadline=None, max_examples=300, database=None)
@given(SYMBOLS.filter(len), SYMBOLS, SYMBOLS, SYMBOLS)
def test_anchor_is_independent_of_surrounding_context(window, prefix, gap, suffix):
    words = pair_hash(np.array(prefix + window + gap + window + suffix, np.uint64), 1)
    starts = np.array([len(prefix), len(prefix + window + gap)])
    first, second = window_anchors(words, starts, len(window))
    assert first == second


def test_anchors_are_sparse_relative_to_windows():
    words = pair_hash(np.random.default_rng(0).zipf(1.3, 20_000).astype(np.uint64), 1)
    assert (
        len(set(window_anchors(words, np.arange(len(words) - 49), 50))) < len(words) / 8
    )


def test_removes_duplicate_fifty_word_passages_from_later_documents(spark):
    rng = random.Random(3)
    passage = generate_words(rng, 130)

    def pad(words, padding=30):
        return " ".join(
            generate_words(rng, padding) + words + generate_words(rng, padding)
        )

    rows = [(5, pad(passage)), (4, " ".join(passage[80:])), (None, pad(passage))]
    rows += [
        (10 + length, pad(passage[7 : 7 + length])) for length in (49, 50, 51, 100)
    ]
    rows += [
        (200, pad(passage[:50] + passage[60:110] + ["x"] + passage[:50])),
        (201, pad(passage, 20_000)),
    ]
    rows += [
        (300, "a " * 200),
        (301, "a " * 50),
        (302, "a b " * 60),
        (303, "b a " * 25),
        (304, "a " * 20 + "b " * 30),
    ]
    rows += [(400, pad(generate_words(rng, 60) * 2))] * 2 + [
        (401, pad(passage)),
        (401, pad(passage[:70])),
    ]
    rows += [(1000 + i, "\n".join(passage)) for i in range(40)] + EDGE_CASE_ROWS
    assert_matches_brute_force(
        table(spark, rows, ["removed_spans", "text_hash", "block_id", "n_words"]),
        rows,
        50,
        block_bytes=4000,
    )


@pytest.mark.parametrize("width", [1, 13])
def test_two_word_vocabulary_matches_brute_force(spark, width):
    rng = random.Random(width)
    rows = [
        (doc_id, " ".join(rng.choices("ab", k=rng.randint(0, 120))))
        for doc_id in range(60)
    ]
    assert_matches_brute_force(table(spark, rows), rows, width, block_bytes=1000)


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [(1, "b c d"), (2, "a\n\nb  c d e\tf")]
    kept_texts = {
        row["doc_id"]: row["kept_text"]
        for row in collect_rows(dedup_substrings(table(spark, rows), 3))
    }
    assert kept_texts == {1: "b c d", 2: "a\n\ne\tf"}


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_tables_without_words(spark, rows):
    assert_matches_brute_force(table(spark, rows), rows, 50)


def test_report_matches_reference_sql(spark, sample_lake):
    report = queries.substring_dedup_report(spark, sample_lake.path)
    assert_same_rows(report, sample_lake.sql(queries_sql.DEDUPLICATED_PASSAGES))
