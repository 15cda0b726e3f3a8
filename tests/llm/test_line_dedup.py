"""Test line deduplication against Python and SQL reference implementations."""

import random
from collections import defaultdict

import pytest

from playlake.llm import queries, queries_sql
from playlake.llm.line_dedup import dedup_lines
from tests.llm.corpus import EDGE_CASE_ROWS, ascii_lower, generate_prose, table
from tests.support.compare import assert_same_rows, get_physical_plan, collect_rows

FOOTER = "Subscribe to our newsletter"


def brute_force(rows):
    def normalize(line):
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)] |= {doc_id} - {None}
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        candidates = [
            (index, doc_ids_by_line[normalize(line)])
            for index, line in enumerate(lines)
            if len(normalize(line)) >= 20
        ]
        dropped = [
            index
            for index, ids in candidates
            if len(ids) >= 3 and doc_id not in (None, max(ids))
        ]
        kept_text = "\n".join(
            line for index, line in enumerate(lines) if index not in set(dropped)
        )
        yield {
            "doc_id": doc_id,
            "text": text,
            "n_lines": len(lines),
            "dropped_lines": dropped,
            "kept_text": kept_text,
        }


@pytest.mark.parametrize("broadcasts", [True, False])
def test_keeps_duplicate_lines_only_in_document_with_max_id(spark, request, broadcasts):
    if not broadcasts:
        request.getfixturevalue("without_broadcasts")
    rng = random.Random(1)
    edge_cases = [
        "x" * 19,
        "é" * 20,
        "É" * 20,
        "\u00a0" + FOOTER,
        f" \t{FOOTER.upper()}\r",
        "",
    ]
    rare_lines = [generate_prose(rng, 6) for _ in range(60)]
    rows = [
        (i, "\n".join(rng.choices([FOOTER] * 20 + edge_cases + rare_lines, k=4)))
        for i in range(60)
    ]
    rows += [
        (70, "\n".join([FOOTER, generate_prose(rng, 9)] * 1000)),
        (None, FOOTER),
        (71, f"a\n{FOOTER}"),
        (71, FOOTER),
    ]
    rows += [(72, "held by one document alone")] * 3 + [
        (99, f"{FOOTER}\n{FOOTER}\n"),
        *EDGE_CASE_ROWS,
    ]
    result = dedup_lines(
        table(spark, rows, ["dropped_lines", "text_hash", "line", "result"])
    )
    assert_same_rows(
        result.drop("text_hash", "line", "result"), list(brute_force(rows))
    )
    assert collect_rows(result.select("text_hash", "result").distinct()) == [
        {"text_hash": "extra", "result": "extra"}
    ]


def test_empty_input_returns_no_rows_and_plan_has_no_python_udfs(spark):
    result = dedup_lines(table(spark, []))
    assert result.count() == 0
    assert "Python" not in get_physical_plan(result)


def test_report_matches_reference_sql(spark, sample_lake):
    report = queries.line_dedup_report(spark, sample_lake.path)
    assert_same_rows(report, sample_lake.sql(queries_sql.DEDUPLICATED_LINES))
