"""Compute the expected inputs of load, cleaning and model steps from posted playbooks and files, in pure Python."""

import csv
import io
import json
import re
from collections.abc import Iterator
from operator import itemgetter

from tests.support import plain

NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
# Regex pattern and parser for each data type, in the order that schema inference tries them.
TYPES = {
    "boolean": (r"(?i)true|false", lambda value: value.lower() == "true"),
    "bigint": (r"[+-]?[0-9]{1,18}", int),
    "double": (NUMBER_PATTERN, float),
    "string": (r"(?s).*", str),
}
SCHEMA_TYPES = {
    "boolean": TYPES["boolean"],
    "number": TYPES["double"],
    "integer": (r"[+-]?[0-9]{1,9}", int),
}


def get_current_posts(lake) -> dict[str, tuple[int, dict[int, dict]]]:
    """Map each analysis directory to the ID of its latest accepted post and that post's jobs keyed by step."""
    posts = {}
    for post in sorted(
        lake.rows("study_posts"), key=itemgetter("received_at", "post_id")
    ):
        body = plain.parse_json_object(post["body"]) or {}
        if body.get("token") == "sample-token":
            jobs = {job["step"]: job for job in body["jobs"]}
            posts[f"{body['database-id']}/analysis-{body['analysis-id']}".lower()] = (
                post["post_id"],
                jobs,
            )
    return posts


def parse_file_records(path: str, content: str, txt_columns: list[str]) -> list[dict]:
    extension = path.rpartition(".")[2].lower()
    text = content.removeprefix("\ufeff")
    lines = re.split(r"\r?\n", text)
    if extension == "jsonl":
        valid_lines = (
            line for line in lines if plain.parse_json_object(line) is not None
        )
        objects = (
            json.loads(line, parse_int=str, parse_float=str) for line in valid_lines
        )
        records = [
            {key: json.dumps(v) if isinstance(v, bool) else v for key, v in obj.items()}
            for obj in objects
        ]
    else:
        field_pattern = r'(?:"(?:[^"]|"")*+"|[^",\r\n]*+)'
        if extension == "csv" and re.fullmatch(
            rf"{field_pattern}(?:(?:,|\r?\n){field_pattern})*+", text
        ):
            columns, *rows = list(csv.reader(io.StringIO(text, newline=""))) or [[]]
        elif extension == "tsv":
            columns, *rows = (
                line.split("\t") for line in lines[:1] + list(filter(None, lines[1:]))
            )
        else:
            columns, rows = txt_columns, [
                line.split(" ") for line in lines if line and extension == "txt"
            ]
        has_valid_header = (
            len({name.strip(" ").lower() for name in columns} - {""})
            == len(columns)
            > 0
        )
        records = [
            dict(zip(columns, row, strict=True))
            for row in rows
            if has_valid_header and len(row) == len(columns)
        ]
    return plain.normalize_values(
        [
            {name.strip(" ").lower(): value for name, value in record.items()}
            for record in records
        ]
    )


def load(
    lake, analysis_dir: str, job: dict
) -> tuple[dict[str, str], list[tuple[str, int, dict]]]:
    """Return the inferred schema and a (file path, record number, typed row) tuple for each input record."""
    files_by_dir = plain.group_by(
        lake.rows("study_files"), lambda file: file["file_path"].rpartition("/")[0]
    )
    txt_columns = job.get("columns") or ["name", "age", "amount"]
    records = [
        (file["file_path"], record_no, record)
        for file in files_by_dir.get(f"{analysis_dir}/raw-{job['id']}")
        or files_by_dir.get(f"{analysis_dir}/raw", [])
        for record_no, record in enumerate(
            parse_file_records(file["file_path"], file["content"], txt_columns), start=1
        )
    ]
    schema = {}
    for name in {name for *_, record in records for name in record}:
        values = [record[name] for *_, record in records if record.get(name)] or [
            "text"
        ]
        schema[name] = next(
            dtype
            for dtype, (pattern, _) in TYPES.items()
            if all(re.fullmatch(pattern, v) for v in values)
        )

    def cast_record(record: dict) -> dict:
        return {
            name: record.get(name) and TYPES[dtype][1](record[name])
            for name, dtype in schema.items()
        }

    return schema, [
        (path, record_no, cast_record(record)) for path, record_no, record in records
    ]


def apply_job_schema(rows: list[dict], job: dict) -> list[dict]:
    properties = (job.get("json-schema") or {}).get("properties", {})
    cast_rules = {
        name.lower(): SCHEMA_TYPES[field_schema["type"]]
        for name, field_schema in properties.items()
    }

    def cast_value(name: str, value):
        if name not in cast_rules or value is None:
            return value
        pattern, parse = cast_rules[name]
        return parse(str(value)) if re.fullmatch(pattern, str(value)) else None

    return [
        {name: cast_value(name, value) for name, value in row.items()} for row in rows
    ]


def iter_steps_with_inputs(
    lake,
) -> Iterator[tuple[str, int, dict, dict[int, dict], list[dict]]]:
    """Yield (analysis dir, post ID, job, all jobs, input rows) for each child of a successful load or cleaning step."""
    for analysis_dir, (post_id, jobs) in get_current_posts(lake).items():
        pending = [
            (job, [row for *_, row in load(lake, analysis_dir, job)[1]])
            for job in jobs.values()
            if job["from"] == 0
        ]
        pending = [(job, rows) for job, rows in pending if rows]
        while pending:
            parent, rows = pending.pop()
            for job in (jobs[step] for step in parent["next"] if step):
                yield analysis_dir, post_id, job, jobs, rows
                if job["title"] == "cleaning":
                    cleaned_rows = rows and plain.clean(
                        apply_job_schema(rows, job), str(job.get("max-shrink", 1))
                    )
                    pending += [] if cleaned_rows is None else [(job, cleaned_rows)]
