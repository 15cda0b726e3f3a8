"""Test the corpus pipeline end to end on a lake seeded with records for each stage to filter out."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.corpus import generate_low_quality_text, generate_prose
from tests.support.compare import collect_rows
from tests.support.lake import Lake

CONFLICTING_COLUMNS = (
    "kept",
    "document",
    "dropped_lines",
    "keeper",
    "contaminated",
    "n_words",
    "token_ids",
)
DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
    | dict.fromkeys(CONFLICTING_COLUMNS, pa.string())
)
BENCHMARK_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})


def write_lake(lake_dir, rows, items):
    extra_cols = dict.fromkeys(CONFLICTING_COLUMNS, "extra")
    documents = [
        {"doc_id": i, "text": text, "n_chars": text and len(text) or None, **extra_cols}
        for i, text in rows
    ]
    return (
        Lake(lake_dir)
        .write("documents", documents, DOCUMENTS_SCHEMA)
        .write("benchmark", items, BENCHMARK_SCHEMA)
    )


def test_each_stage_drops_expected_documents_and_keeps_clean_ones(spark, tmp_path):
    rng = random.Random(17)
    footer = generate_prose(rng, 9)
    question = generate_prose(rng, 25)
    duplicate_text = generate_prose(rng, 90)
    clean_texts = {i: generate_prose(rng, 150) for i in range(100)}
    rows = [
        (i, f"{text}\n{footer}" if i < 10 else text) for i, text in clean_texts.items()
    ]
    rows += [(100 + i, generate_low_quality_text(rng, 150)) for i in range(20)] + [
        (120, None),
        (121, ""),
    ]
    rows += [(200, duplicate_text), (201, duplicate_text), (202, duplicate_text)]
    rows += [
        (300, clean_texts[20]),
        (301, clean_texts[21] + " Three more words."),
        (22, clean_texts[22]),
    ]
    rows += [
        (400, f"{generate_prose(rng, 80)} {question.lower()}"),
        (None, generate_prose(rng, 80)),
    ]
    lake = write_lake(tmp_path / "lake", rows, [{"item_id": 1, "text": question}])

    tokenized = collect_rows(
        corpus_pipeline.run(spark, lake.path, str(tmp_path / "out"))
    )

    stage_outputs = [
        pq.read_table(tmp_path / "out" / name).to_pylist()
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    ids = [
        {row["doc_id"] for row in stage}
        for stage in [lake.rows("documents"), *stage_outputs]
    ]
    dropped_ids = [before - after for before, after in zip(ids, ids[1:], strict=False)]
    assert dropped_ids == [set(range(100, 122)), {200, 201}, {300, 301}, {400}]
    for row in (row for stage in stage_outputs for row in stage):
        assert list(row) == DOCUMENTS_SCHEMA.names and row["n_chars"] == len(
            row["text"]
        )
        assert {row[name] for name in CONFLICTING_COLUMNS} == {"extra"}
    assert [row["doc_id"] for row in stage_outputs[-1] if footer in row["text"]] == [9]
    assert len(tokenized) == len(ids[-1]) and all(
        row["lossless"] and row["n_tokens"] > 0 for row in tokenized
    )


def test_empty_lake_produces_no_tokens(spark, tmp_path):
    assert (
        collect_rows(corpus_pipeline.run(spark, write_lake(tmp_path, [], []).path))
        == []
    )
