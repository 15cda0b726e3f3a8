"""Pure-Python reference implementations of value parsing, file handling and cleaning, written for clarity over speed."""

import csv
import json
import math
import re
from collections import Counter, defaultdict
from fractions import Fraction
from operator import itemgetter
from statistics import fmean


def group_by(rows, key) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[row[key] if isinstance(key, str) else key(row)].append(row)
    return dict(groups)


def pick(row: dict, *columns: str) -> dict:
    return {name: row[name] for name in columns}


def normalize_value(value):
    if isinstance(value, str):
        return value.strip(" ") or None
    return None if isinstance(value, float) and not math.isfinite(value) else value


def normalize_values(rows: list[dict]) -> list[dict]:
    return [
        {name: normalize_value(value) for name, value in row.items()} for row in rows
    ]


def distinct(rows: list[dict]) -> list[dict]:
    return list({tuple(row.values()): row for row in rows}.values())


def drop_null_rows(rows: list[dict], columns) -> list[dict]:
    return [row for row in rows if all(row[name] is not None for name in columns)]


def plan_cleaning(
    rows: list[dict], max_shrink: str
) -> tuple[list[dict], list[str], list[dict]]:
    """Return the normalized rows (deduplicated if max_shrink allows), the columns to impute, and the retained rows."""
    rows, min_rows = normalize_values(rows), len(rows) * (1 - Fraction(max_shrink))
    base_rows = distinct(rows) if len(distinct(rows)) >= min_rows else rows
    ranked_columns = sorted(
        rows[0], key=lambda name: (-sum(row[name] is None for row in base_rows), name)
    )
    for num_imputed in range(len(ranked_columns) + 1):
        if (
            len(
                retained_rows := drop_null_rows(base_rows, ranked_columns[num_imputed:])
            )
            >= min_rows
        ):
            return base_rows, ranked_columns[:num_imputed], retained_rows
    raise AssertionError("filling every column always meets the limit")


def clean(rows: list[dict], max_shrink: str) -> list[dict] | None:
    """Return the cleaned rows, or None if a column that needs imputation is entirely null."""
    base_rows, impute_columns, retained_rows = plan_cleaning(rows, max_shrink)
    fill_values = {}
    for name in impute_columns:
        values = [row[name] for row in drop_null_rows(base_rows, [name])]
        if not values:
            return None
        counts = Counter(values)
        fill_values[name] = (
            fmean(values)
            if isinstance(values[0], float)
            else min(counts, key=lambda v: (-counts[v], v))
        )
    return [
        {
            name: fill_values[name] if value is None else value
            for name, value in row.items()
        }
        for row in retained_rows
    ]


def parse_small_integer(text: str | None) -> int | None:
    return (
        int(text)
        if text is not None and re.fullmatch(r"[+-]?[0-9]{1,9}", text)
        else None
    )


def parse_json_object(text: str | None, lower_keys: bool = False) -> dict | None:
    def reject_constant(constant):
        raise ValueError(constant)

    def build_object(pairs):
        return {key.lower() if lower_keys else key: value for key, value in pairs}

    try:
        parsed = json.loads(
            text or "", parse_constant=reject_constant, object_pairs_hook=build_object
        )
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


def keep_if_type(value, *types):
    return value if type(value) in types else None


def as_json_int(value) -> int | None:
    return value if type(value) is int and -(2**31) <= value < 2**31 else None


def as_json_number(value) -> float | None:
    return normalize_value(float(value)) if type(value) in (int, float) else None


def get_current_files(lake) -> list[tuple[dict, dict[int, str]]]:
    """Return the latest upload for each path, with its lines keyed by line number."""
    lines_by_upload = group_by(lake.rows("raw_lines"), "upload_id")
    upload_groups = group_by(lake.rows("uploads"), "file_path").values()
    latest_uploads = (
        max(group, key=lambda upload: (upload["uploaded_at"], upload["upload_id"]))
        for group in upload_groups
    )
    return [
        (
            upload,
            {
                line["line_no"]: line["line_text"]
                for line in lines_by_upload.get(upload["upload_id"], [])
            },
        )
        for upload in latest_uploads
    ]


def csv_fields(line: str) -> list[str] | None:
    has_valid_quoting = re.fullmatch(r'(?:,(?:"(?:[^"]|"")*+"|[^",]*+))*', "," + line)
    return next(csv.reader([line])) if has_valid_quoting else None


def build_folder_catalog(lake) -> list[dict]:
    entries = []
    for records in group_by(
        drop_null_rows(lake.rows("analysis_records"), ["dir_path"]), "dir_path"
    ).values():
        latest_record = max(
            records, key=lambda record: (record["inserted_at"], record["record_id"])
        )
        job = parse_json_object(latest_record["job_json"]) or {}
        column = keep_if_type(job.get("column"), str)
        entries.append(
            pick(
                latest_record, "dir_path", "record_id", "inserted_at", "directory_kind"
            )
            | {
                name: keep_if_type(job.get(name), str)
                for name in ("title", "algorithm")
            }
            | {
                "column_name": column and column.lower(),
                "max_shrink": as_json_number(job.get("max-shrink")),
            }
        )
    return entries


def winners(playbook: dict) -> dict[int, dict]:
    return {
        job["step"]: job
        for job in playbook["jobs"] or []
        if job and job["step"] is not None
    }


def get_latest_playbooks(lake) -> dict[str, dict]:
    """Return the latest submission for each analysis, keyed by analysis directory."""
    submissions = drop_null_rows(lake.rows("playbooks"), ["database_id", "analysis_id"])
    analyses = group_by(
        submissions,
        lambda row: f"{row['database_id']}/analysis-{row['analysis_id']}".lower(),
    )
    return {
        analysis_dir: max(rows, key=itemgetter("received_at", "submission_id"))
        for analysis_dir, rows in analyses.items()
    }
