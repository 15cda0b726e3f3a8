"""Test rendezvous sharding: weighted distribution, stability and slot assignment."""

import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from playlake.llm import queries
from playlake.llm.sharding import (
    assign_shards,
    equal_weights,
    rendezvous_shard,
    write_shards,
)
from playlake.session import default_settings
from tests.llm.corpus import EDGE_CASE_ROWS, table
from tests.support.compare import assert_same_rows, get_physical_plan, collect_rows


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row["shard"]].append(row["slot"])
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_distribution_matches_weights_and_resharding_moves_minimal_keys(spark):
    weights = {0: 1, 1: 2, 5: 5}
    layouts = [weights, weights | {9: 2}, weights | {1: 4}, {0: 1, 5: 5}]
    shards = (
        spark.range(20_000)
        .select(*(rendezvous_shard(F.col("id"), layout) for layout in layouts))
        .collect()
    )
    fractions = {
        shard: count / len(shards)
        for shard, count in Counter(row[0] for row in shards).items()
    }
    assert fractions == pytest.approx({0: 1 / 8, 1: 2 / 8, 5: 5 / 8}, abs=0.01)
    assert sum(row[1] == 9 for row in shards) / len(shards) == pytest.approx(
        0.2, abs=0.01
    )
    for original, after_add, after_reweight, after_remove in shards:
        assert (
            after_add in (original, 9)
            and after_reweight in (original, 1)
            and original in (after_remove, 1)
        )


def test_slots_are_contiguous_and_independent_of_partitioning(
    spark, without_broadcasts
):
    rows = [
        *((i, f"text {i}") for i in range(200)),
        *((7, f"hot {i}") for i in range(100)),
        (8, "x" * 10**6),
    ]
    docs = table(
        spark, rows + EDGE_CASE_ROWS, ["shard", "slot", "rank", "offset", "count"]
    )
    assigned = collect_rows(assign_shards(docs, equal_weights(3)))
    assert len(assigned) == len(rows + EDGE_CASE_ROWS)
    assert {row["rank"] for row in assigned} == {"extra"}
    assert all(
        len({row["shard"] for row in assigned if row["doc_id"] == key}) == 1
        for key in (7, None)
    )
    assert_contiguous_slots(assigned)
    assert_same_rows(assign_shards(docs.repartition(7), equal_weights(3)), assigned)


def test_slot_assignment_splits_skewed_duplicates_across_tasks(spark):
    records = spark.range(0, 3000, 1, 12).selectExpr(
        "if(id % 3 = 0, id, 7) as doc_id", "'extra' as piece"
    )
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assigned = assign_shards(records, equal_weights(3), copies_per_task=100)
        rows = collect_rows(assigned.withColumn("task", F.spark_partition_id()))
    tasks = [row.pop("task") for row in rows]
    assert (
        max(
            Counter(
                task
                for task, row in zip(tasks, rows, strict=True)
                if row["doc_id"] == 7
            ).values()
        )
        < 1200
    )
    slots = sorted(row["slot"] for row in rows if row["doc_id"] == 7)
    assert slots == list(range(slots[0], slots[0] + 2000)) and len(rows) == 3000
    assert_contiguous_slots(rows)
    assert_same_rows(
        assign_shards(records.repartition(5), equal_weights(3), copies_per_task=100),
        rows,
    )


def test_shard_files_are_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(500), equal_weights(2), "id"),
        str(tmp_path / "shards"),
    )
    for shard in (0, 1):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert len(slots) > 200 and slots == list(range(len(slots)))


def test_empty_input_and_invalid_weights(spark):
    assert assign_shards(table(spark, []), equal_weights(4)).count() == 0
    for weights in ({}, {0: 0.0}):
        with pytest.raises(ValueError, match="positive weight"):
            assign_shards(table(spark, []), weights)


def test_manifest_covers_every_document(spark, sample_lake):
    manifest = queries.shard_manifest(spark, sample_lake.path)
    assert "Python" not in get_physical_plan(manifest)
    rows = collect_rows(manifest)
    texts = {
        row["doc_id"]: (row["text"] or "").encode()
        for row in sample_lake.rows("documents")
    }
    expected = sorted(
        (doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in texts.items()
    )
    assert (
        sorted((row["doc_id"], row["size"], row["text_crc32"]) for row in rows)
        == expected
    )
    assert {row["shard"] for row in rows} == set(range(40))
    assert {
        row["grown_shard"] for row in rows if row["grown_shard"] != row["shard"]
    } == {40}
    assert_contiguous_slots(rows)
