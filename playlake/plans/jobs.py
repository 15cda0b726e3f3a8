"""Analysis steps, each of which reads one store folder and writes another.

A step overwrites any previous output before writing its log record, so a record guarantees that the
write completed. ``job`` is the playbook job to record; if omitted, the arguments are recorded instead.
"""

import json
from collections.abc import Mapping, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake import filesystem
from playlake.functions.paths import CLEANING, FOLDER_NAMES_BY_TITLE, LOAD
from playlake.learning.algorithms import resolve_algorithm
from playlake.learning.model import fit_model_or_raise, input_counts
from playlake.operators.cleaning import clean_and_report
from playlake.operators.rows import get_latest_by_key
from playlake.plans.store import Store, parse_analysis_key
from playlake.records.log import RAW_DATA, RECORD_ORDER
from playlake.records.reports import before_and_after
from playlake.session import scratch_scope
from playlake.sources.files import read_raw_folder
from playlake.sources.folders import write_folder
from playlake.views.results import build_chart_tables


@scratch_scope()
def load_step(
    store: Store,
    input_folder: str,
    output_folder: str,
    declared: Mapping[str, str] | None = None,
    line_separator: str | None = None,
    columns: Sequence[str] | None = None,
    *,
    job: Mapping | None = None,
    attempt: int = 1,
) -> DataFrame:
    """Load the files in a raw folder, writing rejected lines and files to ``rejected/<output_folder>`` in the store."""
    _validate_folders(store, LOAD, input_folder, output_folder)
    job = job or {"title": LOAD}
    loaded_df, rejected_df = read_raw_folder(
        store.spark, store.location(input_folder), declared, line_separator, columns
    )
    write_folder(rejected_df, f"{store.root}/rejected/{output_folder}")
    step = str(job["step"]) if "step" in job else None
    raw_record = {
        "directory_kind": RAW_DATA,
        "dir_path": input_folder,
        "for_job_step": step,
        "attempt": attempt,
    }
    return _write_and_record_step(
        store, loaded_df, output_folder, job, {"attempt": attempt}, earlier=[raw_record]
    )


@scratch_scope()
def cleaning_step(
    store: Store,
    input_folder: str,
    output_folder: str,
    max_shrink: float | None = None,
    json_schema: str | Mapping | None = None,
    *,
    job: Mapping | None = None,
    attempt: int = 1,
) -> DataFrame:
    """Deduplicate and handle missing values, dropping at most ``max_shrink`` of the rows, and record the report."""
    _validate_folders(store, CLEANING, input_folder, output_folder)
    job = job or {
        "title": CLEANING,
        "max-shrink": max_shrink,
        "json-schema": json_schema,
    }
    cleaned_df, report = clean_and_report(
        store.read(input_folder), max_shrink, json_schema
    )
    return _write_and_record_step(
        store, cleaned_df, output_folder, job, {"attempt": attempt, **report}
    )


@scratch_scope()
def model_step(
    store: Store,
    title: str,
    algorithm: str | None,
    input_folder: str,
    output_folder: str,
    column: str | None,
    *,
    details: Sequence[str] = (),
    lenient: bool = False,
    job: Mapping | None = None,
    attempt: int = 1,
    **options,
) -> DataFrame:
    """Fit a classification, regression or clustering model and write the input columns plus ``prediction``.

    Predictions from an earlier model step get a numeric suffix, such as ``prediction_1``. The record
    lists the algorithm used, the features, the excluded columns and the skipped row counts, so no
    substitution or omission is silent. The store's identifier columns are features only if explicitly listed.
    ``options`` are passed to :func:`fit_model`, and ``details`` to :meth:`Model.predict`.
    """
    _validate_folders(store, title, input_folder, output_folder)
    job = job or {
        "title": title,
        "algorithm": algorithm,
        "column": column,
        "options": options,
    }
    resolved_algorithm = resolve_algorithm(title, algorithm, lenient)
    input_df = _rename_conflicting_columns(
        store.read(input_folder), ["prediction", *details]
    )
    if options.get("features") is None:
        id_columns = [
            name for name in input_df.columns if name.lower() in store.identifiers
        ]
        options = options | {"exclude": [*options.get("exclude", ()), *id_columns]}
    model = fit_model_or_raise(input_df, resolved_algorithm, column, **options)
    target = column and column.lower()
    features = sorted(feature.name for feature in model.encoding.features)
    excluded_columns = sorted(
        name
        for name in input_df.columns
        if name not in features and name.lower() != target
    )
    metadata = {
        "algorithm_run": resolved_algorithm,
        "column_name": target,
        "features": features,
        "left_out": excluded_columns,
    }
    counts = input_counts(model, input_df, column)
    return _write_and_record_step(
        store,
        model.predict(input_df, details),
        output_folder,
        job,
        {"attempt": attempt, **metadata},
        **counts,
    )


@scratch_scope()
def chart_step(
    store: Store, dir_path: str, job_kind: str, column_name: str | None = None
) -> dict[str, DataFrame]:
    """Write the chart tables for a step's output to ``charts/<dir_path>`` in the store.

    Cleaning steps also get a ``before_and_after`` table, built from the report in their latest record.
    """
    analysis_key = parse_analysis_key(dir_path)
    charts = build_chart_tables(store.read(dir_path), job_kind, column_name)
    if job_kind == CLEANING:
        records_df = store.records.read_analysis(*analysis_key).filter(
            F.col("dir_path") == dir_path
        )
        charts["before_and_after"] = before_and_after(
            get_latest_by_key(records_df, ["dir_path"], RECORD_ORDER)
        )
    return {
        name: write_folder(df, f"{store.root}/charts/{dir_path}/{name}")
        for name, df in charts.items()
    }


def _rename_conflicting_columns(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    suffix = next(
        n for n in count(1) if not any(f"{name}_{n}" in rows.columns for name in names)
    )
    return rows.withColumnsRenamed({name: f"{name}_{suffix}" for name in names})


def _validate_folders(
    store: Store, title: str, input_folder: str, output_folder: str
) -> None:
    """Ensure a step overwrites only a folder of its own job type, never user uploads or its own input."""
    parse_analysis_key(output_folder)
    if not output_folder.rpartition("/")[2].startswith(
        f"{FOLDER_NAMES_BY_TITLE[title]}-"
    ):
        raise ValueError(
            f"a {title} step writes a folder named {FOLDER_NAMES_BY_TITLE[title]}-<step>, not {output_folder}"
        )
    if filesystem.contains(
        store.spark, store.location(output_folder), store.location(input_folder)
    ):
        raise ValueError(f"writing {output_folder} would replace the step's own input")


def _write_and_record_step(
    store: Store,
    rows: DataFrame,
    folder: str,
    job: Mapping,
    metadata: Mapping,
    earlier: Sequence[Mapping] = (),
    **metrics: Column,
) -> DataFrame:
    """Write a step's output, then record it with ``metadata`` and metrics aggregated over the written rows."""
    written_df = write_folder(rows, store.location(folder))
    metrics_df = written_df.agg(
        F.count("*").alias("row_count"),
        *(expr.alias(name) for name, expr in metrics.items()),
    )
    record = {
        "directory_kind": f"{FOLDER_NAMES_BY_TITLE[job['title']]}-data",
        "dir_path": folder,
        "job_json": json.dumps(job),
        **metrics_df.first().asDict(),
        **metadata,
    }
    store.records.add(*parse_analysis_key(folder), [*earlier, record])
    return written_df
