"""Test benchmark decontamination against a brute-force sliding-window search."""

import random
import re

import pytest

from playlake.llm import queries, queries_sql
from playlake.llm.decontamination import find_contamination
from playlake.session import create_local_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    generate_words,
    generate_prose,
    table,
)
from tests.support.compare import assert_same_rows, collect_rows

ITEMS_SCHEMA = "item_id long, text string"


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text or ""))


def brute_force(rows, items):
    windows = [
        (item_id, w[i : i + 10])
        for item_id, text in items
        if (w := words(text))
        for i in range(max(1, len(w) - 9))
    ]
    for doc_id, text in rows:
        tokens, hit_positions, matched_ids = words(text), set(), set()
        for item_id, window in windows:
            for start in (
                i
                for i, word in enumerate(tokens)
                if word == window[0] and tokens[i : i + len(window)] == window
            ):
                hit_positions.update(range(start, start + len(window)))
                matched_ids.add(item_id)
        ids = sorted(map(str, matched_ids - {None}))
        yield {
            "doc_id": doc_id,
            "n_words": len(tokens),
            "n_hit": len(hit_positions),
            "item_ids": ids,
            "contaminated": bool(hit_positions),
        }


@pytest.mark.parametrize("automaton_bytes", [1 << 20, 1500])
def test_finds_every_window_occurrence(spark, automaton_bytes):
    rng = random.Random(2)
    long_item = generate_words(rng, 30)
    null_id_item = generate_words(rng, 14)
    items = [
        (10, " ".join(long_item)),
        (9, " ".join(long_item[5:20])),
        (2, "Same row"),
        (2, "one ID"),
        (3, "?!"),
    ]
    items += [
        (4, None),
        (None, " ".join(null_id_item)),
        (5, "İ 😀\u2003WIDE"),
        (6, "x x"),
    ]
    rows = [
        (
            1,
            f"{generate_prose(rng, 20)} {', '.join(long_item[3:16]).title()} {generate_prose(rng, 9)}",
        ),
        (2, " ".join(long_item[:9])),
        (3, "_".join(null_id_item)),
        (4, "same rows, samerow, x x x x"),
        (5, f"{generate_prose(rng, 40_000)}\n{' '.join(long_item[-10:])}"),
        *EDGE_CASE_ROWS,
    ]
    docs = table(spark, rows, ["hit_spans", "n_hit", "window", "item_id"])
    result = find_contamination(
        docs,
        create_local_table(spark, items, ITEMS_SCHEMA),
        automaton_bytes=automaton_bytes,
    )
    assert_same_rows(
        result.drop("text", "hit_spans", "window", "item_id"),
        list(brute_force(rows, items)),
    )


def test_span_offsets_index_original_text(spark):
    text = "Ünï… so: WHAT is   two\nplus two?? (Four, héh) done"
    items = create_local_table(
        spark,
        [(1, "What is two plus two?", "héh")],
        "item_id long, question string, answer string",
    )
    (row,) = collect_rows(
        find_contamination(table(spark, [(1, text)]), items, ["question", "answer"])
    )
    matched_texts = [
        text[span["first_char"] : span["end_char"]] for span in row["hit_spans"]
    ]
    assert matched_texts == ["WHAT is   two\nplus two", "héh"]


def test_empty_tables(spark):
    assert (
        find_contamination(
            table(spark, []), create_local_table(spark, [(1, "a")], ITEMS_SCHEMA)
        ).count()
        == 0
    )
    assert (
        find_contamination(
            table(spark, EDGE_CASE_ROWS), create_local_table(spark, [], ITEMS_SCHEMA)
        )
        .filter("contaminated")
        .count()
        == 0
    )


def test_report_matches_reference_sql(spark, sample_lake):
    report = queries.contamination_report(spark, sample_lake.path)
    assert_same_rows(report, sample_lake.sql(queries_sql.CONTAMINATED_WORDS))
