"""Spark session setup and shared scratch storage for intermediate tables."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playlake import filesystem

# Settings required for correct results. This one makes duplicate JSON keys resolve to their last value.
REQUIRED_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}
DEFAULT_SETTINGS = {
    **REQUIRED_SETTINGS,
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    # Recording a Python call site for every column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Without this, shuffle files remain after their job ends until the JVM runs garbage collection.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Setting the file open cost to the maximum partition size stops Spark from packing several files into one task.
_TASK_PER_FILE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "1g",
    "spark.sql.files.openCostInBytes": "1g",
}

_scratch_scope: ContextVar[list[tuple[SparkSession, str]]] = ContextVar(
    "scratch folders of the innermost scope"
)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("playlake").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply unset required settings to an externally created session. Called when opening a table or store."""
    apply_default_settings(spark, REQUIRED_SETTINGS)
    return spark


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors, as set by ``spark.checkpoint.dir``.

    It may be left unset only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="playlake-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession) -> str:
    """Create a folder in the checkpoint directory, deleted when its :func:`scratch_scope` or the application ends."""
    folder = f"{get_checkpoint_dir(spark)}/playlake-{uuid.uuid4().hex}"
    filesystem.make_temporary_folder(spark, folder)
    _scratch_scope.get([]).append((spark, folder))
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in a block or function on exit. Its results must not read from them."""
    created_folders = []
    token = _scratch_scope.set(created_folders)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        for spark, folder in created_folders:
            filesystem.remove_temporary_folder(spark, folder)


def materialize(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``df`` to a scratch folder (a new one by default) and read it back. The result survives executor loss."""
    table_path = f"{folder or scratch_folder(df.sparkSession)}/table"
    df.write.parquet(table_path)
    return df.sparkSession.read.schema(df.schema).parquet(table_path)


def materialize_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, int]:
    """Run :func:`materialize` and also return a count or sum over the result, or 0 if it is empty."""
    # An Observation would avoid this read, but in Spark 4.1 it leaves the session's MLlib models unserializable.
    stored_df = materialize(df)
    return stored_df, stored_df.agg(metric).first()[0] or 0


def materialize_bounded(df: DataFrame, max_task_rows: int) -> DataFrame:
    """Like :func:`materialize`, but return a plain scan with at most ``max_task_rows`` rows per task.

    Each file is capped at that limit. If Spark would pack too many files into a partition, use one task per file.
    """
    spark = df.sparkSession
    table_path = f"{scratch_folder(spark)}/table"
    df.write.option("maxRecordsPerFile", max_task_rows).parquet(table_path)
    stored_df = spark.read.schema(df.schema).parquet(table_path)
    if stored_df.count() <= max_task_rows:
        return stored_df
    largest_partition_rows = (
        stored_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    )
    return (
        stored_df
        if largest_partition_rows <= max_task_rows
        else _clone_session_with_task_per_file(spark)
        .read.schema(df.schema)
        .parquet(table_path)
    )


def _clone_session_with_task_per_file(spark: SparkSession) -> SparkSession:
    """Clone the session to scan one file per task. Scan settings are per session, and other jobs may share it."""
    cloned_session = spark.newSession()
    for key, value in (spark.conf.getAll | _TASK_PER_FILE_SETTINGS).items():
        # Non-Spark keys are passed to the file system, which may need them to open the files.
        if spark.conf.isModifiable(key) or not key.startswith("spark."):
            cloned_session.conf.set(key, value)
    cloned_session.conf.unset("spark.sql.files.maxPartitionNum")
    return cloned_session


def materialize_and_clean_up(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build`` and delete its intermediate scratch tables and shuffle files."""
    folder = scratch_folder(spark)
    with scratch_scope(), default_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
        return materialize(build(), folder)


def spread(df: DataFrame) -> DataFrame:
    """Rebalance a scan before expensive per-row work. Skip the shuffle if it has enough partitions for all cores."""
    has_too_few_partitions = (
        df.rdd.getNumPartitions() < df.sparkSession.sparkContext.defaultParallelism
    )
    return df.hint("rebalance") if has_too_few_partitions else df


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> list[str]:
    """Apply the settings that are not already set on the session, and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Call :func:`apply_default_settings` on entry and unset the applied keys on exit."""
    applied_keys = apply_default_settings(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation embedded in the plan, so reading it starts no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def map_concurrently[T, R](
    spark: SparkSession,
    func: Callable[[T], R],
    items: Sequence[T],
    max_workers: int = 8,
) -> list[R]:
    """Apply ``func`` to each item in a thread pool, so that their Spark jobs run concurrently."""
    if len(items) == 1:
        return [func(items[0])]
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
