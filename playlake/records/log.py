"""Append-only logs, keyed by user and analysis."""

import uuid
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake import filesystem
from playlake.operators.rows import conform_to_schema
from playlake.session import create_local_table
from playlake.sources.folders import filter_by_key, write_by_key

ANALYSIS_KEY = ("database_id", "analysis_id")
RECORD_ORDER = ("inserted_at", "record_id")

# The ``kind`` of a run's final record, and the ``directory_kind`` of a load's input folder.
METADATA = "metadata"
RAW_DATA = "raw-data"

# Metrics for a step's output folder: missing values per column for cleaning steps, training data details for models.
STEP_METRICS_SCHEMA = """
    row_count bigint, rows_in bigint, repeats_dropped bigint,
    gaps array<struct<column_name: string, nulls_before: bigint, cells_refused: bigint, cells_filled: bigint>>,
    algorithm_run string, column_name string, features array<string>, left_out array<string>, rows_skipped bigint,
    train_rows bigint
"""
RECORD_SCHEMA = f"""
    record_id bigint, inserted_at timestamp_ntz, database_id string, analysis_id string, kind string,
    directory_kind string, dir_path string, for_job_step string, job_json string, metadata map<string,string>,
    attempt int, {STEP_METRICS_SCHEMA}
"""
MESSAGE_SCHEMA = """
    record_id bigint, inserted_at timestamp_ntz, database_id string, analysis_id string,
    step int, dir_path string, job_kind string, column_name string
"""

_COMMITTED = "_COMMITTED"


class AnalysisLog:
    """An append-only log that supports reading the entries of a single analysis.

    Each append writes to a new subfolder, so existing files are never modified and jobs can append
    concurrently. Bulk appends are bucketed by analysis under ``shared`` and become visible once their commit
    marker is written. The few entries of a single run go into one file in that analysis's folder under
    ``own``, so reads of other analyses never have to list them.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str = RECORD_SCHEMA):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self._nothing = create_local_table(spark, [], schema)

    def append(self, entries: DataFrame, name: str | None = None) -> None:
        """Append entries that already have an ID and timestamp. Missing columns are filled with nulls.

        Passing a ``name`` makes retries idempotent: the call is a no-op once an append with that name is committed.
        """
        if name and self.has_append(name):
            return
        folder = f"{self.folder}/shared/append={name or 'unnamed'}.{uuid.uuid4().hex}"
        write_by_key(conform_to_schema(entries, self.schema), folder, ANALYSIS_KEY)
        filesystem.create_marker_file(self.spark, f"{folder}/{_COMMITTED}")

    def append_missing(self, entries: DataFrame) -> None:
        """Append only the entries whose ``record_id`` is not already in the log."""
        self.append(entries.join(self.read(), "record_id", "left_anti"))

    def has_append(self, name: str) -> bool:
        """Return whether an append with this name has been committed."""
        return filesystem.glob_exists(
            self.spark, f"{self.folder}/shared/append={name}.*/{_COMMITTED}"
        )

    def append_new(
        self, entries: DataFrame, position: Column, name: str | None = None
    ) -> None:
        """Append entries with a new ID and the current timestamp. ``position`` orders them within an analysis."""
        self.append(_with_id_and_timestamp(entries, position), name)

    def add(
        self, database_id: str, analysis_id: str, entries: Sequence[Mapping]
    ) -> None:
        """Write a small batch of new entries for one analysis to a single file, preserving their order."""
        keyed_entries = (
            {"database_id": database_id, "analysis_id": analysis_id, **entry}
            for entry in entries
        )
        rows = [
            (position, *map(entry.get, self._nothing.columns))
            for position, entry in enumerate(keyed_entries)
        ]
        entries_df = _with_id_and_timestamp(
            create_local_table(self.spark, rows, f"place int, {self.schema}"),
            F.col("place"),
        )
        folder = f"{self._own_folder(database_id, analysis_id)}/{uuid.uuid4().hex}"
        entries_df.drop("place").coalesce(1).write.parquet(folder)

    def read(self) -> DataFrame:
        """Read all entries."""
        return self._all_below(f"{self.folder}/own", *self._committed())

    def read_analysis(self, database_id: str, analysis_id: str) -> DataFrame:
        """Read the entries of one analysis, scanning only its own folder and its bucket."""
        own_folder = self._own_folder(database_id, analysis_id)
        key = {"database_id": database_id, "analysis_id": analysis_id}
        if not (committed_paths := self._committed()):
            return self._all_below(own_folder)
        shared_df = (
            self.spark.read.schema(self.schema)
            .option("basePath", f"{self.folder}/shared")
            .parquet(*committed_paths)
        )
        return self._all_below(own_folder).unionByName(
            filter_by_key(shared_df, key).drop("append")
        )

    def _committed(self) -> list[str]:
        markers = filesystem.glob_paths(
            self.spark, f"{self.folder}/shared/*/{_COMMITTED}"
        )
        return [marker.rpartition("/")[0] for marker in markers]

    def _own_folder(self, database_id: str, analysis_id: str) -> str:
        return f"{self.folder}/own/database-{quote(database_id, safe='')}/analysis-{quote(analysis_id, safe='')}"

    def _all_below(self, *folders: str) -> DataFrame:
        existing_folders = [
            folder for folder in folders if filesystem.exists(self.spark, folder)
        ]
        if not existing_folders:
            return self._nothing
        return self.spark.read.schema(self.schema).parquet(
            *existing_folders, recursiveFileLookup=True
        )


def _with_id_and_timestamp(entries: DataFrame, position: Column) -> DataFrame:
    now = F.lit(datetime.now(UTC).replace(tzinfo=None).isoformat()).cast(
        "timestamp_ntz"
    )
    return entries.withColumns(
        {
            "record_id": F.xxhash64(F.lit(uuid.uuid4().hex), *ANALYSIS_KEY, position),
            "inserted_at": F.timestamp_add("MICROSECOND", position, now),
        }
    )
