"""List an analysis's folders in the store, with row counts computed from the stored data."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.plans.runner import AnalysisResult
from playlake.plans.store import Store
from playlake.records.log import RAW_DATA
from playlake.session import create_local_table
from playlake.sources.files import read_raw_folder


def _count_rows_by_folder(store: Store, dfs_by_path: dict[str, DataFrame]) -> DataFrame:
    row_count = F.count("*").alias("row_count")
    count_dfs = (
        df.agg(F.lit(path).alias("dir_path"), row_count)
        for path, df in dfs_by_path.items()
    )
    return reduce(
        DataFrame.unionByName,
        count_dfs,
        create_local_table(store.spark, [], "dir_path string, row_count bigint"),
    )


def list_written_folders(store: Store, result: AnalysisResult) -> DataFrame:
    """List the steps of a run that have an output folder, with their execution order and row count."""
    ordered_steps = enumerate(result.steps.items(), start=1)
    steps = [
        (step, order, outcome.dir_path)
        for order, (step, outcome) in ordered_steps
        if outcome.dir_path
    ]
    steps_df = create_local_table(
        store.spark, steps, "step int, run_order int, dir_path string"
    )
    counts_df = _count_rows_by_folder(
        store, {path: store.read(path) for _, _, path in steps}
    )
    return steps_df.join(counts_df, "dir_path").select(*steps_df.columns, "row_count")


def list_recorded_folders(
    store: Store, database_id: str, analysis_id: str
) -> DataFrame:
    """List every record of an analysis, with its attempt number and its folder's current row count."""
    records_df = store.records.read_analysis(database_id, analysis_id).select(
        F.coalesce("directory_kind", "kind").alias("record_kind"), "dir_path", "attempt"
    )
    # Safe to collect: an analysis has at most two folders per playbook step.
    folders = records_df.select("dir_path", "record_kind").dropna().distinct().collect()
    dfs_by_path = {
        path: (
            read_raw_folder(store.spark, store.location(path)).kept
            if kind == RAW_DATA
            else store.read(path)
        )
        for path, kind in folders
    }
    return records_df.join(
        _count_rows_by_folder(store, dfs_by_path), "dir_path", "left"
    ).select(*records_df.columns, "row_count")
