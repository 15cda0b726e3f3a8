"""Tests for scalability: skew handling, narrow query plans, and no data loss on interruption."""

import re

import pytest
from pyspark.sql import functions as F

from playlake import filesystem
from playlake.cli import discover_jobs
from playlake.operators.lookup import Lookup
from playlake.operators.rows import index_distinct_values
from playlake.plans import queries as plans
from playlake.session import (
    materialize,
    scratch_folder,
    scratch_scope,
    get_checkpoint_dir,
    map_concurrently,
)
from playlake.views import queries as views
from tests.support.compare import assert_same_rows, get_physical_plan, collect_rows


@pytest.fixture
def without_adaptive_plans(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", "true")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, without_broadcasts, how):
    df = spark.range(600).selectExpr(
        "id", "case id % 3 when 0 then 1 when 1 then null else id % 50 end as key"
    )
    lookup_df = spark.range(60).selectExpr("id % 30 as key", "id as fact")
    assert_same_rows(
        Lookup(lookup_df, ["key"]).join(df, how),
        collect_rows(df.join(lookup_df, "key", how)),
    )


def test_salted_join_preserves_columns_that_collide_with_internal_names(
    spark, without_broadcasts
):
    df = spark.range(60).selectExpr("id % 2 as key", "'sea' as _salt", "id as _slices")
    lookup_df = spark.range(2).selectExpr("id as key", "id as fact")
    assert_same_rows(
        Lookup(lookup_df, ["key"]).join(df), collect_rows(df.join(lookup_df, "key"))
    )


@pytest.mark.parametrize("hot_key", ["1", "null"])
def test_hot_key_is_distributed_across_partitions(
    spark, without_broadcasts, without_adaptive_plans, hot_key
):
    df = spark.range(10_000).selectExpr("id", f"if(id < 9000, {hot_key}, id) as key")
    joined_df = Lookup(
        spark.range(10_000).selectExpr("id as key", "id as fact"), ["key"]
    ).join(df, "left")
    assert (
        joined_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 6000
    )


def test_lookup_broadcast_threshold_uses_uncompressed_size(spark):
    assert Lookup(spark.range(100).selectExpr("id", "'x' as text"), ["id"]).is_small
    assert not Lookup(
        spark.range(100).selectExpr("id", "repeat('x', 200000) as text"), ["id"]
    ).is_small


def test_distinct_values_are_indexed_across_partitions(spark, without_adaptive_plans):
    indexed_df = index_distinct_values(
        spark.range(3000).selectExpr("nullif(id % 1000, 999) * 3 as value"),
        "value",
        "number",
    )
    assert sorted(map(tuple, indexed_df.collect())) == [
        (3 * index, index) for index in range(999)
    ]


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    assert all(
        get_checkpoint_dir(spark).removeprefix("file:") in file
        for file in materialize(spark.range(5)).inputFiles()
    )


def test_scratch_scope_deletes_only_folders_created_inside_it(spark, tmp_path):
    existing_folder = scratch_folder(spark)
    with scratch_scope():
        scoped_folders = [
            scratch_folder(spark),
            *map_concurrently(spark, scratch_folder, [spark, spark]),
        ]
        assert all(filesystem.exists(spark, folder) for folder in scoped_folders)
    assert filesystem.exists(spark, existing_folder) and not any(
        filesystem.exists(spark, folder) for folder in scoped_folders
    )
    filesystem.remove_temporary_folder(spark, str(tmp_path))
    assert tmp_path.exists()


@pytest.mark.parametrize(
    "query",
    [
        plans.visualize_job,
        plans.last_job_per_step,
        plans.playbook_step_folders,
    ],
)
def test_per_playbook_queries_avoid_shuffles_and_prune_columns(
    spark, awkward_lake, query
):
    plan = get_physical_plan(query(spark, awkward_lake.path))
    assert "Exchange" not in plan
    read_schemas = re.findall(r"ReadSchema: (.*)", plan)
    assert read_schemas and not any(
        "nodes" in schema or "max_shrink" in schema for schema in read_schemas
    )


@pytest.mark.parametrize("query", [views.view_top_values, views.view_scatter_sample])
def test_rankings_apply_window_group_limit_before_shuffle(spark, awkward_lake, query):
    assert re.search(
        r"WindowGroupLimit\n.*\n.*Partial",
        get_physical_plan(query(spark, awkward_lake.path)),
    )


@pytest.mark.parametrize("name", discover_jobs())
def test_jobs_handle_empty_tables_and_avoid_cross_joins_and_python_udfs(
    spark, empty_lake, name
):
    result_df = discover_jobs()[name](spark, empty_lake.path)
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython",
        get_physical_plan(result_df),
    )
    describes_columns_or_limits = {"column_name", "limit_pct"} & set(result_df.columns)
    assert not collect_rows(result_df) or describes_columns_or_limits


@pytest.mark.parametrize(
    ("hot_rows", "hot_facts"), [(9000, 1), (900, 100)], ids=["many rows", "many facts"]
)
def test_hot_key_in_single_partition_is_distributed_by_array_values(
    spark, without_broadcasts, without_adaptive_plans, hot_rows, hot_facts
):
    df = spark.range(10_000, numPartitions=1).selectExpr(
        f"if(id < {hot_rows}, 0, id) as key", "array(id) as values"
    )
    lookup_df = spark.range(10_000).selectExpr(
        f"if(id < {hot_facts}, 0, id) as key", "id as fact"
    )
    row_counts = dict(
        Lookup(lookup_df, ["key"])
        .join(df)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ).values()
    assert sum(row_counts) == hot_rows * hot_facts + 10_000 - hot_rows and max(
        row_counts
    ) < 0.6 * sum(row_counts)
