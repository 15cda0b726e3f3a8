"""Tests for the analysis record log and the reports built on it."""

from collections import defaultdict
from operator import itemgetter
from statistics import fmean

import pytest

from playlake.records import queries, queries_sql
from playlake.records.catalog import FolderCatalog
from playlake.records.log import AnalysisLog
from playlake.sources.tables import read_table
from tests.support import plain
from tests.support.awkward import SCHEMAS
from tests.support.compare import assert_same_rows
from tests.support.lake import Lake


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.records_by_kind, queries_sql.SUMMARY_BY_KIND),
        (queries.analysis_metadata, queries_sql.LAST_METADATA),
        (queries.folder_job_kind, queries_sql.FOLDER_KINDS),
        (queries.audit_step_folders, queries_sql.FOLDER_AUDIT),
        (queries.storage_by_user, queries_sql.STORAGE_TOTALS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_matches_sql(spark, lake, query, sql):
    assert_same_rows(query(spark, lake.path), lake.sql(sql))


def test_read_analysis_prunes_other_buckets(spark, awkward_lake, tmp_path):
    log = AnalysisLog(spark, str(tmp_path / "log"))
    log.append(read_table(spark, awkward_lake.path, "analysis_records"))
    by_analysis = plain.group_by(
        awkward_lake.rows("analysis_records"),
        lambda r: (r["database_id"], r["analysis_id"]),
    )
    analysis_df = log.read_analysis("007", "1e3")
    filtered_log_df = log.read().filter("database_id = '007' and analysis_id = '1e3'")
    (bucket_file,) = {
        row[0] for row in filtered_log_df.select("_metadata.file_path").collect()
    }
    for file in tmp_path.rglob("*.parquet"):
        if file.parent.name not in bucket_file.split("/"):
            file.write_text(
                "Made unreadable for the test: the other buckets must not be opened."
            )
    assert {row.record_id for row in analysis_df.collect()} == {
        row["record_id"] for row in by_analysis["007", "1e3"]
    }


def test_append_preserves_order_and_existing_files(spark, tmp_path):
    log = AnalysisLog(spark, str(tmp_path / "log"))
    assert log.read_analysis("lab", "a").count() == 0
    log.add("lab", "a", [{"dir_path": "first"}, {"dir_path": "second"}])
    original_contents = {
        file: file.read_bytes() for file in tmp_path.rglob("*.parquet")
    }
    log.add("lab", "a", [{"kind": "metadata", "metadata": {"key": None}}])
    assert all(
        file.read_bytes() == content for file, content in original_contents.items()
    )
    entries = log.read().orderBy("inserted_at").collect()
    assert [entry.dir_path for entry in entries] == ["first", "second", None]
    assert [entry.metadata for entry in entries] == [None, None, {"key": None}]
    assert len({entry.record_id for entry in entries}) == 3


def test_incremental_load_appends_new_records_and_skips_existing(
    spark, awkward_lake, tmp_path
):
    records = awkward_lake.rows("analysis_records")
    for name, batch in (
        ("first", records[: 2 * len(records) // 3]),
        ("second", records[len(records) // 3 :]),
    ):
        lake = Lake(tmp_path / name).write(
            "analysis_records", batch, SCHEMAS["analysis_records"]
        )
        summary_df = queries.records_by_kind(spark, lake.path, str(tmp_path / "store"))
    assert_same_rows(summary_df, awkward_lake.sql(queries_sql.SUMMARY_BY_KIND))


def test_catalog_keeps_latest_settings_per_folder(spark, lake, tmp_path):
    records_df = read_table(spark, lake.path, "analysis_records")
    catalog = FolderCatalog(spark, str(tmp_path))
    for condition in ("record_id > 650", "record_id <= 650", "record_id <= 650"):
        catalog.merge(records_df.filter(condition))
    assert_same_rows(catalog.read(), plain.build_folder_catalog(lake))


def test_lead_time_is_measured_from_input_record_to_output_record(spark, lake):
    steps = {}
    for record in sorted(
        lake.rows("analysis_records"), key=itemgetter("inserted_at", "record_id")
    ):
        job = plain.parse_json_object(record["job_json"]) or {}
        if plain.as_json_int(job.get("step")) is not None:
            steps[record["database_id"], record["analysis_id"], job["step"]] = (
                record["inserted_at"],
                job,
            )
    lead_times = defaultdict(list)
    for (*analysis_key, _), (written_at, job) in steps.items():
        upstream_step = steps.get(
            (*analysis_key, plain.as_json_int(job.get("from")) or None)
        )
        if upstream_step and upstream_step[0] <= written_at:
            group_key = tuple(
                plain.keep_if_type(job.get(name), str)
                for name in ("title", "algorithm")
            )
            lead_times[group_key].append(
                (written_at - upstream_step[0]).total_seconds()
            )
    expected = [
        {"title": title, "algorithm": algorithm, "step_count": len(seconds)}
        | {
            "min_seconds": min(seconds),
            "mean_seconds": fmean(seconds),
            "max_seconds": max(seconds),
        }
        for (title, algorithm), seconds in lead_times.items()
    ]
    assert_same_rows(queries.step_lead_times(spark, lake.path), expected)
