"""Tests for loading uploads and raw folders. The malformed lines are synthetic test data."""

import gzip
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from playlake.sources import queries, queries_sql
from playlake.sources.folders import read_by_key
from playlake.sources.loaded_files import LoadedFiles
from playlake.sources.tables import read_table
from tests.support import plain
from tests.support.compare import assert_same_rows, collect_rows


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.load_files_with_header, queries_sql.CELLS_OF_FILES_WITH_HEADERS),
        (queries.infer_column_types, queries_sql.FOLDER_SCHEMAS),
        (queries.check_file_headers, queries_sql.HEADER_REPORT),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_matches_sql(spark, lake, query, sql):
    assert_same_rows(query(spark, lake.path), lake.sql(sql))


def test_json_lines_keep_only_values_of_the_expected_type(spark, lake):
    expected = [
        {
            "upload_id": upload["upload_id"],
            "line_no": line_no,
            "name": plain.keep_if_type(record.get("name"), str),
            "age": plain.as_json_int(record.get("age")),
            "amount": plain.as_json_int(record.get("amount")),
            "score": plain.as_json_number(record.get("score")),
            "active": plain.keep_if_type(record.get("active"), bool),
            "other_keys": sorted(
                record.keys() - {"name", "age", "amount", "score", "active"}
            ),
        }
        for upload, lines in plain.get_current_files(lake)
        if upload["file_path"].lower().endswith(".jsonl")
        for line_no, text in lines.items()
        if (record := plain.parse_json_object(text, lower_keys=True)) is not None
    ]
    assert_same_rows(queries.load_json_lines(spark, lake.path), expected)


def _parse_cells_by_line(path: str, lines: dict[int, str]) -> dict[int, dict]:
    if path.endswith(".jsonl"):
        records = {
            line_no: plain.parse_json_object(text, lower_keys=True)
            for line_no, text in lines.items()
        }
        return {
            line_no: {
                key: str(value)
                for key, value in record.items()
                if type(value) in (str, int)
            }
            for line_no, record in records.items()
            if record is not None
        }
    splitters = {
        ".txt": lambda text: text.split(" "),
        ".tsv": lambda text: text.split("\t"),
        ".csv": plain.csv_fields,
    }
    if path[-4:] not in splitters:
        return {}
    parsed = {
        line_no: splitters[path[-4:]](text) or []
        for line_no, text in lines.items()
        if text
    }
    header = ["name", "age", "amount"] if path.endswith(".txt") else parsed.pop(1, [])
    names = [name.strip(" ").lower() for name in header]
    if not names or "" in names or len(set(names)) < len(names):
        return {}
    return {
        n: dict(zip(names, fields, strict=True))
        for n, fields in parsed.items()
        if len(fields) == len(names)
    }


def test_mixed_folders_match_columns_by_name(spark, lake, tmp_path):
    expected = [
        {
            "upload_id": upload["upload_id"],
            "line_no": line_no,
            "dir_path": upload["file_path"].rpartition("/")[0],
            **{
                name: plain.normalize_value(cells.get(name))
                for name in ("name", "town")
            },
            **{
                name: plain.parse_small_integer(plain.normalize_value(cells.get(name)))
                for name in ("age", "amount")
            },
        }
        for upload, lines in plain.get_current_files(lake)
        for line_no, cells in _parse_cells_by_line(
            upload["file_path"].lower(), lines
        ).items()
    ]
    assert_same_rows(
        queries.load_mixed_folders(spark, lake.path, str(tmp_path)), expected
    )

    folder, folder_rows = next(iter(plain.group_by(expected, "dir_path").items()))
    stored_df = read_by_key(
        spark, f"{tmp_path}/loaded/status=kept", {"dir_path": folder}
    )
    assert_same_rows(stored_df.drop("line_text", "reason"), folder_rows)


def test_rejected_files_and_lines_are_quarantined(
    spark, awkward_lake, tmp_path, without_broadcasts
):
    loaded_df = queries.load_files_with_header(spark, awkward_lake.path, str(tmp_path))
    assert_same_rows(
        loaded_df, awkward_lake.sql(queries_sql.CELLS_OF_FILES_WITH_HEADERS)
    )
    rejected = collect_rows(spark.read.parquet(f"{tmp_path}/loaded/status=rejected"))
    file_rejection_reasons = sorted(
        row["reason"] for row in rejected if row["line_no"] is None
    )
    assert file_rejection_reasons == [
        "bad_quotes",
        "empty_name",
        "name_twice",
        "no_header",
        "no_header",
    ]
    rejected_lines = {(row["line_text"], row["reason"]) for row in rejected}
    assert {
        ("short,1", "field_count"),
        ("", "empty_line"),
        ('"a"b,1,2,3,4,5,6', "bad_quotes"),
    } <= rejected_lines


def test_every_line_is_either_loaded_or_reported_as_rejected(spark, lake):
    expected = Counter()
    for upload, lines in plain.get_current_files(lake):
        path = upload["file_path"].lower()
        if path.endswith((".txt", ".csv", ".tsv", ".jsonl")):
            has_header = path.endswith("sv") and bool(
                _parse_cells_by_line(path, dict.fromkeys((1, 2), lines.get(1, "")))
            )
            rejected_count = (
                len(lines) - has_header - len(_parse_cells_by_line(path, lines))
            )
            expected[upload["file_path"].rpartition("/")[0]] += rejected_count
    actual = Counter()
    for row in collect_rows(queries.report_rejected_lines(spark, lake.path)):
        actual[row["dir_path"]] += row["line_count"]
        assert row["reason"] and row["file_count"] > 0
    assert actual == expected


class TestLoadedFiles:
    EXPECTED = f"{queries_sql.TEXT_ROWS} SELECT * EXCLUDE (dir_path, is_kept) FROM text_rows WHERE is_kept"

    @pytest.mark.parametrize("first", ["upload_id <= 23", "upload_id > 23"])
    def test_merge_keeps_latest_upload_regardless_of_batch_order(
        self, spark, awkward_lake, tmp_path, first
    ):
        uploads_df, lines_df = (
            read_table(spark, awkward_lake.path, name)
            for name in ("uploads", "raw_lines")
        )
        table = LoadedFiles(spark, str(tmp_path))
        for condition in (first, f"not ({first})", first):
            table.merge(uploads_df.filter(condition), lines_df)
        assert_same_rows(table.read(), awkward_lake.sql(self.EXPECTED))

    def test_rows_from_interrupted_merge_are_not_visible(
        self, spark, awkward_lake, tmp_path, monkeypatch
    ):
        uploads_df, lines_df = (
            read_table(spark, awkward_lake.path, name)
            for name in ("uploads", "raw_lines")
        )
        table = LoadedFiles(spark, str(tmp_path))
        table.merge(uploads_df.filter("upload_id > 20"), lines_df)
        committed_rows = collect_rows(table.read())
        with monkeypatch.context() as patch:
            patch.setattr(table.index, "merge", lambda *_: None)
            table.merge(uploads_df, lines_df)
        assert_same_rows(table.read(), committed_rows)
        table.merge(uploads_df, lines_df)
        assert_same_rows(table.read(), awkward_lake.sql(self.EXPECTED))


def _collect_rejection_reasons(rejected_df) -> list[tuple[str, str]]:
    return sorted(
        (row.file_path.rpartition("/")[2], row.reason) for row in rejected_df.collect()
    )
